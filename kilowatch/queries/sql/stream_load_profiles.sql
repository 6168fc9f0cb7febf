SELECT profile, coalesce(calendar.bucket, -1)::INT AS bucket, count(*) AS row_count,
    count(power_kw) AS load_values, avg(power_kw) AS avg_load_kw
FROM finite_readings, LATERAL (VALUES
    ('hour', hour(read_at)), ('weekday', dayofweek(read_at) + 1), ('month', month(read_at))
) AS calendar(profile, bucket) GROUP BY ALL
