-- The record last written for each meter and valid time.
SELECT * FROM prediction_records WHERE read_at IS NOT NULL
QUALIFY written = max(written) OVER (PARTITION BY meter_id, read_at)
