SELECT message_id, meter_id, timestamp_text,
    coalesce(COLUMNS(* EXCLUDE (message_id, meter_id, received_at, read_at, timestamp_text)), 0)
FROM decoded_messages JOIN (
    SELECT message_id, predicted_load_kw FROM scored_messages WHERE kind = 'plain' AND is_current
) USING (message_id)
