SELECT * EXCLUDE (bad_cells)
    REPLACE (overload::INT AS overload, transformer_fault::INT AS transformer_fault), bad_cells
FROM (
    SELECT export_id, line_no, meter_id, read_at, column_name, value,
        (count(*) FILTER (cell != '' AND value IS NULL)
            OVER (PARTITION BY export_id, line_no))::INT AS bad_cells
    FROM csv_cells
) PIVOT (any_value(value) FOR column_name IN (
    'voltage_v', 'current_a', 'power_kw', 'reactive_kvar', 'power_factor', 'solar_kw',
    'wind_kw', 'grid_kw', 'volt_fluct_pct', 'overload', 'transformer_fault', 'temperature_c',
    'humidity_pct', 'price_usd_kwh', 'load_kw'
))
