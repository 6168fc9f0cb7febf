WITH delays AS (
    SELECT *, (epoch_us(modified_at) - epoch_us(read_at)) / 1e6 AS delay FROM prediction_records
)
SELECT modified_at::DATE AS written_date, count(*) AS records, count(DISTINCT file_id) AS files,
    list(delay ORDER BY delay)[(50 * records + 99) // 100] AS median_delay_s,
    list(delay ORDER BY delay)[(95 * records + 99) // 100] AS p95_delay_s,
    max(delay) AS max_delay_s, count(*) FILTER (delay > 5) AS slow_records
FROM delays WHERE delay IS NOT NULL GROUP BY written_date
