-- The archive with its rows numbered, and with NaN and infinities as null.
SELECT row_number() OVER (ORDER BY reading_id) AS row_no, reading_id, meter_id, read_at, loaded_at,
    CASE WHEN isfinite(COLUMNS(* EXCLUDE (reading_id, meter_id, read_at, loaded_at)))
        THEN COLUMNS(* EXCLUDE (reading_id, meter_id, read_at, loaded_at)) END
FROM meter_readings
