SELECT (dayofweek(read_at) + 1)::INT AS weekday, count(*) AS row_count,
    count(power_kw) AS load_values, avg(power_kw) AS avg_load_kw
FROM finite_readings GROUP BY ALL
