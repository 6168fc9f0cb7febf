WITH filled_cells AS (
    SELECT *, min(value) OVER own < max(value) OVER own AS varies,
        coalesce(value, if(column_name IN ('overload', 'transformer_fault'),
            trunc(avg(value) OVER own), avg(value) OVER own)) AS filled
    FROM reading_cells WHERE meter_id IS NOT NULL WINDOW own AS (PARTITION BY meter_id, column_name)
), capped_cells AS (
    SELECT *,
        if(varies, avg(filled) OVER own - 3 * stddev_samp(filled) OVER own, filled) AS low,
        if(varies, avg(filled) OVER own + 3 * stddev_samp(filled) OVER own, filled) AS high,
        least(greatest(filled, low), high) AS capped
    FROM filled_cells WINDOW own AS (PARTITION BY meter_id, column_name)
), scaled_cells AS (
    SELECT *, avg(capped) OVER own AS center,
        CASE varies WHEN true THEN stddev_samp(capped) OVER own WHEN false THEN 1 END AS spread,
        (capped - center) / spread AS cleaned
    FROM capped_cells WINDOW own AS (PARTITION BY meter_id, column_name)
)
SELECT * EXCLUDE (row_no)
FROM (SELECT row_no, reading_id, meter_id, read_at, column_name, cleaned FROM scaled_cells)
PIVOT (any_value(cleaned) FOR column_name IN (
    'voltage_v', 'current_a', 'power_kw', 'reactive_kvar', 'power_factor', 'solar_kw',
    'wind_kw', 'grid_kw', 'volt_fluct_pct', 'overload', 'transformer_fault', 'temperature_c',
    'humidity_pct', 'price_usd_kwh', 'load_kw'
))
