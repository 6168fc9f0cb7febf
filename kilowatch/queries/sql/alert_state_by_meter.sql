WITH latest AS (
    SELECT * FROM prediction_records WHERE read_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY read_at DESC, written DESC) = 1
), banners AS (
    SELECT meter_id, coalesce(load_or_zero, 0) AS load, read_at, modified_at
    FROM (SELECT DISTINCT meter_id FROM prediction_files) LEFT JOIN latest USING (meter_id)
)
SELECT meter_id, load > 10 AS active, load AS last_value_kw,
    if(load < 0, '-', '') || abs(load)::VARCHAR::DECIMAL(38, 2) AS value_text,
    10::DOUBLE AS threshold_kw, read_at AS latest_at, modified_at AS updated_at
FROM banners
