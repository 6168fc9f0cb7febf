SELECT dimension, coalesce(slices.bucket, -1)::INT AS bucket, count(*) AS row_count,
    avg(error) AS bias_kw, sqrt(avg(error ** 2)) AS rmse_kw,
    if(min(load_kw) < max(load_kw), 1 - avg(error ** 2) / var_pop(load_kw), NULL) AS r2
FROM scored_readings
JOIN (SELECT row_no, 15 - count(value) AS missing FROM reading_cells GROUP BY ALL) USING (row_no),
LATERAL (VALUES
    ('hour', hour(read_at)), ('weekday', dayofweek(read_at) + 1), ('month', month(read_at)),
    ('missing_features', missing)
) AS slices(dimension, bucket)
WHERE by_current_bundle AND load_kw IS NOT NULL GROUP BY ALL
