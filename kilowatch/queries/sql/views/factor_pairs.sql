-- Power beside each load factor: `x` and `y` where both are present, `x0` and `y0` zero-filled.
SELECT cell.meter_id, column_name AS factor,
    if(power_kw IS NULL, NULL, value) AS x, if(value IS NULL, NULL, power_kw) AS y,
    coalesce(value, 0) AS x0, coalesce(power_kw, 0) AS y0
FROM reading_cells AS cell JOIN finite_readings USING (row_no)
WHERE column_name IN ('temperature_c', 'solar_kw', 'wind_kw', 'humidity_pct', 'price_usd_kwh')
