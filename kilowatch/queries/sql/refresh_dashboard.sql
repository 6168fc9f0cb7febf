WITH newest_files AS (
    SELECT file_id FROM data_files
    QUALIFY row_number() OVER (
        PARTITION BY meter_id ORDER BY modified_at DESC NULLS LAST, file_id DESC) <= 200
), entries AS (
    SELECT * FROM prediction_records JOIN newest_files USING (file_id) WHERE read_at IS NOT NULL
    QUALIFY written = max(written) OVER (PARTITION BY meter_id, timestamp_text)
), kept AS (
    SELECT * FROM entries
    QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY read_at DESC, written DESC) <= 1000
)
SELECT meter_id, (row_number() OVER (PARTITION BY meter_id ORDER BY read_at, written))::INT AS row_no,
    timestamp_text, predicted_load_kw,
    first_value(load_or_zero) OVER (PARTITION BY meter_id ORDER BY read_at DESC, written DESC)
        AS alert_value,
    alert_value > 10 AS alert_active
FROM kept
