-- Heartbeats whose cumulative count fell below the host's previous report.
WITH reports AS (
    SELECT hostname, reported_at::TIMESTAMP AS reported_at, max(message_count) AS message_count
    FROM host_heartbeats
    GROUP BY hostname, reported_at
),
ordered AS (
    SELECT hostname, reported_at, message_count,
           lag(message_count) OVER (PARTITION BY hostname ORDER BY reported_at) AS previous_count,
           lag(reported_at) OVER (PARTITION BY hostname ORDER BY reported_at) AS previous_at
    FROM reports
)
SELECT * FROM ordered WHERE message_count < previous_count
