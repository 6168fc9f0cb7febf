WITH heeded AS (
    SELECT * FROM prediction_records WHERE read_at IS NOT NULL
    QUALIFY read_at = max(read_at) OVER (PARTITION BY meter_id ORDER BY written)
), rises AS (
    SELECT * FROM heeded
    QUALIFY load_or_zero > 10
        AND lag(load_or_zero, 1, 0) OVER (PARTITION BY meter_id ORDER BY written) <= 10
)
SELECT meter_id, row_number() OVER (PARTITION BY meter_id ORDER BY written) AS alert_no,
    read_at, load_or_zero AS load_kw, file_id
FROM rises
