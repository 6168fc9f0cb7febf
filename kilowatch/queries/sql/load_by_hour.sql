SELECT hour(read_at)::INT AS hour, count(*) AS row_count,
    count(power_kw) AS load_values, avg(power_kw) AS avg_load_kw
FROM finite_readings GROUP BY ALL
