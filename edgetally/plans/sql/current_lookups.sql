-- Current mapping per lookup and key: the message with the highest offset.
SELECT topic_name AS lookup_name,
       lookup_key,
       arg_max_null(lookup_value, msg_offset) AS lookup_value,
       arg_max_null(broker_time, msg_offset)::TIMESTAMP AS updated_at
FROM lookup_updates
GROUP BY topic_name, lookup_key
