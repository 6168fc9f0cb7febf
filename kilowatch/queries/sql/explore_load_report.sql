WITH cells AS (SELECT * FROM csv_cells WHERE is_standard),
power AS (SELECT * FROM cells WHERE column_name = 'power_kw'),
statistics AS (
    SELECT column_name AS item, count(value)::DOUBLE AS count, avg(value) AS mean,
        stddev_samp(value) AS stddev, min(value) AS min, max(value) AS max
    FROM field_names LEFT JOIN cells USING (column_name) GROUP BY column_name
), pairs AS (
    SELECT cells.column_name, coalesce(cells.value, 0) AS x, coalesce(power.value, 0) AS y
    FROM cells JOIN power USING (export_id, line_no)
)
SELECT 'records' AS section, 'all' AS item, count(*)::DOUBLE AS value FROM power
UNION ALL
SELECT section, item, value
FROM statistics UNPIVOT INCLUDE NULLS (value FOR section IN (count, mean, stddev, min, max))
UNION ALL
SELECT profile, coalesce(bucket::VARCHAR, 'unknown'), avg(value)
FROM power, LATERAL (VALUES
    ('hour', hour(read_at)), ('weekday', dayofweek(read_at) + 1), ('month', month(read_at))
) AS calendar(profile, bucket) GROUP BY ALL
UNION ALL
SELECT 'correlation', column_name, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL)
FROM field_names LEFT JOIN pairs USING (column_name)
WHERE column_name IN ('temperature_c', 'solar_kw', 'wind_kw', 'humidity_pct', 'price_usd_kwh')
GROUP BY column_name
