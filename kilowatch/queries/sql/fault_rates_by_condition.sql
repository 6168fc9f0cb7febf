SELECT factor, floor(value / width) * width AS band_start, count(*) AS readings,
    avg((overload != 0)::INT) AS overload_rate, avg((transformer_fault != 0)::INT) AS fault_rate
FROM (SELECT DISTINCT ON (reading_id) * FROM finite_readings), LATERAL (VALUES
    ('power_kw', power_kw, 2), ('temperature_c', temperature_c, 5),
    ('volt_fluct_pct', volt_fluct_pct, 1)
) AS factors(factor, value, width)
WHERE value IS NOT NULL GROUP BY ALL
