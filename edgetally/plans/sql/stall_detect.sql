-- Heartbeats whose non-zero cumulative count equals the host's previous report.
WITH reports AS (
    SELECT hostname, reported_at::TIMESTAMP AS reported_at, max(message_count) AS message_count
    FROM host_heartbeats
    GROUP BY hostname, reported_at
)
SELECT hostname, reported_at, message_count,
       coalesce(message_count <> 0
                AND message_count = lag(message_count) OVER (PARTITION BY hostname ORDER BY reported_at),
                false) AS stalled
FROM reports
