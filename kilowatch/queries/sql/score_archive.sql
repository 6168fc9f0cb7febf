SELECT DISTINCT ON (reading_id)
    reading_id, meter_id, read_at, model_id, predicted_load_kw, error AS residual_kw
FROM scored_readings WHERE by_current_bundle
