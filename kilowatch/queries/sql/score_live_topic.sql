WITH new_messages AS (
    SELECT message_id, shard_id, shard_offset FROM meter_messages
    QUALIFY coalesce(shard_offset > max(shard_offset)
        FILTER (received_at < TIMESTAMP '2025-03-02') OVER (PARTITION BY shard_id), true)
)
SELECT message_id, meter_id, shard_id, shard_offset, timestamp_text, predicted_load_kw
FROM decoded_messages JOIN new_messages USING (message_id) JOIN (
    SELECT message_id, predicted_load_kw FROM scored_messages WHERE kind = 'plain' AND is_current
) USING (message_id)
