-- Every change of a lookup value, per key in offset order.
SELECT lookup_name, lookup_key, old_value, new_value, changed_at, msg_offset
FROM (
    SELECT topic_name AS lookup_name,
           lookup_key,
           lag(lookup_value) OVER (PARTITION BY topic_name, lookup_key ORDER BY msg_offset) AS old_value,
           lookup_value AS new_value,
           broker_time::TIMESTAMP AS changed_at,
           msg_offset
    FROM lookup_updates
)
WHERE old_value IS NOT NULL AND old_value <> new_value
