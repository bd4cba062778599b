-- Messages delivered more than once, per partition and hour of first arrival.
WITH per_msg AS (
    SELECT topic_partition, msg_offset, count(*) AS deliveries, min(broker_time)::TIMESTAMP AS first_at
    FROM edge_logs
    GROUP BY topic_partition, msg_offset
)
SELECT topic_partition, date_trunc('hour', first_at) AS hour, count(*) AS messages,
       sum(deliveries - 1)::BIGINT AS extra_deliveries
FROM per_msg
WHERE deliveries > 1
GROUP BY topic_partition, date_trunc('hour', first_at)
