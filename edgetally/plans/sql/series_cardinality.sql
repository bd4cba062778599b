-- Distinct series and current windows per metric and hour of window start.
WITH current AS (
    SELECT topic_name, series, window_start_ms
    FROM metric_updates
    GROUP BY topic_name, series, window_start_ms
)
SELECT topic_name AS measurement,
       date_trunc('hour', make_timestamp(window_start_ms * 1000)) AS hour,
       count(DISTINCT series) AS series,
       count(*) AS windows
FROM current
GROUP BY topic_name, date_trunc('hour', make_timestamp(window_start_ms * 1000))
