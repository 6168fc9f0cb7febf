WITH entries AS (
    SELECT model_id, column_name, unnest(cleaning[place]) FROM field_names, (
        SELECT * FROM checked_models WHERE kind = 'bundle'
        ORDER BY saved_at DESC, model_id DESC LIMIT 1)
)
SELECT * FROM (
    SELECT reading_id, meter_id, read_at, model_id, column_name,
        (least(greatest(coalesce(value, fill), low), high) - center) / spread AS cleaned
    FROM reading_cells JOIN entries USING (column_name)
) PIVOT (any_value(cleaned) FOR column_name IN (
    'voltage_v', 'current_a', 'power_kw', 'reactive_kvar', 'power_factor', 'solar_kw',
    'wind_kw', 'grid_kw', 'volt_fluct_pct', 'overload', 'transformer_fault', 'temperature_c',
    'humidity_pct', 'price_usd_kwh', 'load_kw'
))
