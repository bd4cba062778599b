-- Requests per minute by cache result, edge and origin, labelled with cachegroup and cdn.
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
),
stamped AS (
    SELECT *,
           CASE WHEN has_cqtq THEN TRY_CAST(trunc(TRY_CAST(cqtq AS DECIMAL(38,18))) AS BIGINT)
                WHEN regexp_full_match(at_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}Z')
                THEN epoch_ms(try_strptime(at_timestamp, '%Y-%m-%dT%H:%M:%S.%gZ'))
           END AS raw_ms,
           CASE WHEN has_cqtq THEN 'cqtq' ELSE '@timestamp' END AS time_source
    FROM parsed
),
timed AS (
    -- Records with a valid event time, and their one-minute window.
    SELECT *, raw_ms AS event_ms, raw_ms - raw_ms % 60000 AS window_ms
    FROM stamped
    WHERE raw_ms BETWEEN 0 AND 9223372036854775
),
latest AS (
    -- Last value per lookup key by a message's first arrival.
    SELECT lookup_name, lookup_key, arg_max(lookup_value, (arrival, topic_partition, msg_offset)) AS lookup_value
    FROM (
        SELECT 'phn_to_cachegroup' AS lookup_name, phn AS lookup_key, cachegroup AS lookup_value,
               min(broker_time) OVER message AS arrival, topic_partition, msg_offset
        FROM timed WHERE phn IS NOT NULL AND cachegroup IS NOT NULL
        WINDOW message AS (PARTITION BY topic_partition, msg_offset)
        UNION ALL
        SELECT 'cachegroup_to_cdn', cachegroup, cdn, min(broker_time) OVER message, topic_partition, msg_offset
        FROM timed WHERE cachegroup IS NOT NULL AND cdn IS NOT NULL
        WINDOW message AS (PARTITION BY topic_partition, msg_offset)
    )
    GROUP BY lookup_name, lookup_key
),
metric AS (
SELECT make_timestamp(window_ms * 1000) AS window_start, crc, phn, shn, count(*) AS value
FROM timed WHERE crc IS NOT NULL AND phn IS NOT NULL AND shn IS NOT NULL
GROUP BY window_ms, crc, phn, shn
)
SELECT m.window_start, m.crc, m.phn, m.shn, g.lookup_value AS cachegroup, d.lookup_value AS cdn, m.value
FROM metric m
LEFT JOIN latest g ON g.lookup_name = 'phn_to_cachegroup' AND g.lookup_key = m.phn
LEFT JOIN latest d ON d.lookup_name = 'cachegroup_to_cdn' AND d.lookup_key = g.lookup_value
