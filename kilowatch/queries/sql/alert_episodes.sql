WITH numbered AS (
    SELECT *, lead(read_at) OVER meter AS next_at,
        count(*) FILTER (load_or_zero <= 10) OVER meter AS calm_before
    FROM final_predictions WINDOW meter AS (PARTITION BY meter_id ORDER BY read_at)
)
SELECT meter_id, min(read_at) AS started_at, max(read_at) AS last_high_at, count(*) AS records,
    max(load_or_zero) AS peak_kw, arg_max_null(next_at, read_at) AS cleared_at,
    (epoch_us(cleared_at) - epoch_us(started_at)) / 1e6 AS duration_s
FROM numbered WHERE load_or_zero > 10 GROUP BY meter_id, calm_before
