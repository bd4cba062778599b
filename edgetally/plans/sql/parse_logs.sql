-- Messages that are JSON objects, with their top-level fields as text.
WITH objects AS (
    -- Messages that are JSON objects, with their (key, value) pairs in order.
    SELECT topic_partition, msg_offset, broker_time::TIMESTAMP AS broker_time, value,
           list_zip(json_keys(value), json_extract(value, '$.*')) AS kv
    FROM edge_logs
    WHERE json_valid(value) AND json_type(value) = 'OBJECT'
),
parsed AS (
    -- Field texts: a repeated key keeps its last value; numbers keep their JSON text.
    SELECT topic_partition, msg_offset, broker_time, value, kv,
           list_contains(json_keys(value), 'cqtq') AS has_cqtq,
           CASE json_type(list_filter(kv, lambda x: x[1] = 'cqtq')[-1][2]) WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(list_filter(kv, lambda x: x[1] = 'cqtq')[-1][2], '$') ELSE list_filter(kv, lambda x: x[1] = 'cqtq')[-1][2]::VARCHAR END AS cqtq,
           CASE json_type(list_filter(kv, lambda x: x[1] = '@timestamp')[-1][2]) WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(list_filter(kv, lambda x: x[1] = '@timestamp')[-1][2], '$') ELSE list_filter(kv, lambda x: x[1] = '@timestamp')[-1][2]::VARCHAR END AS at_timestamp,
           CASE json_type(list_filter(kv, lambda x: x[1] = 'type')[-1][2]) WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(list_filter(kv, lambda x: x[1] = 'type')[-1][2], '$') ELSE list_filter(kv, lambda x: x[1] = 'type')[-1][2]::VARCHAR END AS type,
           CASE json_type(list_filter(kv, lambda x: x[1] = 'phn')[-1][2]) WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(list_filter(kv, lambda x: x[1] = 'phn')[-1][2], '$') ELSE list_filter(kv, lambda x: x[1] = 'phn')[-1][2]::VARCHAR END AS phn,
           CASE json_type(list_filter(kv, lambda x: x[1] = 'shn')[-1][2]) WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(list_filter(kv, lambda x: x[1] = 'shn')[-1][2], '$') ELSE list_filter(kv, lambda x: x[1] = 'shn')[-1][2]::VARCHAR END AS shn,
           CASE json_type(list_filter(kv, lambda x: x[1] = 'pssc')[-1][2]) WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(list_filter(kv, lambda x: x[1] = 'pssc')[-1][2], '$') ELSE list_filter(kv, lambda x: x[1] = 'pssc')[-1][2]::VARCHAR END AS pssc,
           CASE json_type(list_filter(kv, lambda x: x[1] = 'crc')[-1][2]) WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(list_filter(kv, lambda x: x[1] = 'crc')[-1][2], '$') ELSE list_filter(kv, lambda x: x[1] = 'crc')[-1][2]::VARCHAR END AS crc,
           CASE json_type(list_filter(kv, lambda x: x[1] = 'cachegroup')[-1][2]) WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(list_filter(kv, lambda x: x[1] = 'cachegroup')[-1][2], '$') ELSE list_filter(kv, lambda x: x[1] = 'cachegroup')[-1][2]::VARCHAR END AS cachegroup,
           CASE json_type(list_filter(kv, lambda x: x[1] = 'cdn')[-1][2]) WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(list_filter(kv, lambda x: x[1] = 'cdn')[-1][2], '$') ELSE list_filter(kv, lambda x: x[1] = 'cdn')[-1][2]::VARCHAR END AS cdn,
           CASE json_type(list_filter(kv, lambda x: x[1] = 'b')[-1][2]) WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(list_filter(kv, lambda x: x[1] = 'b')[-1][2], '$') ELSE list_filter(kv, lambda x: x[1] = 'b')[-1][2]::VARCHAR END AS b,
           CASE json_type(list_filter(kv, lambda x: x[1] = 'ttms')[-1][2]) WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(list_filter(kv, lambda x: x[1] = 'ttms')[-1][2], '$') ELSE list_filter(kv, lambda x: x[1] = 'ttms')[-1][2]::VARCHAR END AS ttms
    FROM objects
)
SELECT topic_partition, msg_offset, broker_time, cqtq, at_timestamp, type, phn, shn, pssc, crc, cachegroup, cdn, b, ttms
FROM parsed
