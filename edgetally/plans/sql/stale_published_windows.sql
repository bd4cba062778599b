-- Windows whose last update before window start + 11 minutes differs from the current one.
WITH keyed AS (
    SELECT *, broker_time < make_timestamptz((window_start_ms + 660000) * 1000) AS before_cutoff
    FROM metric_updates
),
agg AS (
    SELECT topic_name, series, window_start_ms,
           arg_max_null(long_value, msg_offset) AS current_long,
           arg_max_null(double_value, msg_offset) AS current_double,
           max(msg_offset) FILTER (WHERE before_cutoff) AS pub_offset,
           arg_max_null(long_value, msg_offset) FILTER (WHERE before_cutoff) AS published_long,
           arg_max_null(double_value, msg_offset) FILTER (WHERE before_cutoff) AS published_double
    FROM keyed
    GROUP BY topic_name, series, window_start_ms
)
SELECT topic_name AS measurement, series, make_timestamp(window_start_ms * 1000) AS window_start,
       published_long, published_double, current_long, current_double
FROM agg
WHERE pub_offset IS NULL
   OR published_long IS DISTINCT FROM current_long
   OR published_double IS DISTINCT FROM current_double
