SELECT message_id, meter_id, read_at, model_id, filled_features, capped_features, predicted_load_kw
FROM scored_messages WHERE kind = 'bundle' AND is_current
