-- Current metric windows starting in [2025-05-13 11:50, 2025-05-13 12:00], both ends included.
SELECT topic_name AS measurement,
       series,
       make_timestamp(window_start_ms * 1000) AS window_start,
       arg_max_null(long_value, msg_offset) AS long_value,
       arg_max_null(double_value, msg_offset) AS double_value,
       arg_max_null(broker_time, msg_offset)::TIMESTAMP AS updated_at
FROM metric_updates
WHERE window_start_ms BETWEEN 1747137000000 AND 1747137600000
GROUP BY topic_name, series, window_start_ms
