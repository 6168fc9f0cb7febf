WITH loads AS (
    SELECT *, avg(power_kw) OVER (PARTITION BY meter_id) AS overall FROM finite_readings
    WHERE meter_id IS NOT NULL AND read_at IS NOT NULL AND power_kw IS NOT NULL
)
SELECT meter_id, dayofweek(read_at)::INT + 1 AS weekday, hour(read_at)::INT AS hour_of_day,
    count(*) AS row_count, avg(power_kw) AS avg_load_kw, max(power_kw) AS peak_load_kw,
    avg(power_kw / overall) FILTER (overall > 0) AS relative_load
FROM loads GROUP BY ALL
