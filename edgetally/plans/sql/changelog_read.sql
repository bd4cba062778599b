-- Current metric table: the update with the highest offset per series and window.
SELECT topic_name AS measurement,
       series,
       make_timestamp(window_start_ms * 1000) AS window_start,
       arg_max_null(long_value, msg_offset) AS long_value,
       arg_max_null(double_value, msg_offset) AS double_value,
       arg_max_null(broker_time, msg_offset)::TIMESTAMP AS updated_at
FROM metric_updates
GROUP BY topic_name, series, window_start_ms
