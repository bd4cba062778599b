-- The metric changelog with only the current update of every series and window.
SELECT topic_name, topic_partition, msg_offset, broker_time::TIMESTAMP AS broker_time, series,
       window_start_ms, long_value, double_value
FROM (
    SELECT *, row_number() OVER (PARTITION BY topic_name, series, window_start_ms
                                 ORDER BY msg_offset DESC) AS rn
    FROM metric_updates
)
WHERE rn = 1
