WITH chosen AS (
    SELECT message_id, meter_id, received_at, (
        SELECT model_id FROM checked_models WHERE kind != 'unusable' AND saved_at <= received_at
        ORDER BY saved_at DESC, model_id DESC LIMIT 1
    ) AS model_id
    FROM decoded_messages
)
SELECT chosen.*, predicted_load_kw FROM chosen LEFT JOIN scored_messages USING (message_id, model_id)
