SELECT * EXCLUDE (row_no, missing_cells)
    REPLACE (overload::INT AS overload, transformer_fault::INT AS transformer_fault), missing_cells
FROM (
    SELECT row_no, reading_id, meter_id, read_at, column_name, filled,
        (15 - count(value) OVER (PARTITION BY row_no))::INT AS missing_cells
    FROM cleaned_cells
) PIVOT (any_value(filled) FOR column_name IN (
    'voltage_v', 'current_a', 'power_kw', 'reactive_kvar', 'power_factor', 'solar_kw',
    'wind_kw', 'grid_kw', 'volt_fluct_pct', 'overload', 'transformer_fault', 'temperature_c',
    'humidity_pct', 'price_usd_kwh', 'load_kw'
))
