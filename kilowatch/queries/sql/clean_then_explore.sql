WITH pairs AS (
    SELECT cell.column_name, cell.read_at,
        coalesce(cell.cleaned, 0) AS x, coalesce(power.cleaned, 0) AS y
    FROM cleaned_cells AS cell JOIN cleaned_cells AS power USING (row_no)
    WHERE power.column_name = 'power_kw'
)
SELECT profile AS section, coalesce(bucket::VARCHAR, 'unknown') AS item,
    count(*) AS row_count, avg(y) AS value
FROM pairs, LATERAL (VALUES
    ('hour', hour(read_at)), ('weekday', dayofweek(read_at) + 1), ('month', month(read_at))
) AS calendar(profile, bucket)
WHERE column_name = 'power_kw' GROUP BY ALL
UNION ALL
SELECT 'correlation', column_name, count(x),
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL)
FROM field_names LEFT JOIN pairs USING (column_name)
WHERE column_name IN ('temperature_c', 'solar_kw', 'wind_kw', 'humidity_pct', 'price_usd_kwh')
GROUP BY column_name
