-- The numeric columns in order, with their names in CSV and JSON.
SELECT * FROM (VALUES
    (1, 'voltage_v', 'Voltage (V)'),
    (2, 'current_a', 'Current (A)'),
    (3, 'power_kw', 'Power Consumption (kW)'),
    (4, 'reactive_kvar', 'Reactive Power (kVAR)'),
    (5, 'power_factor', 'Power Factor'),
    (6, 'solar_kw', 'Solar Power (kW)'),
    (7, 'wind_kw', 'Wind Power (kW)'),
    (8, 'grid_kw', 'Grid Supply (kW)'),
    (9, 'volt_fluct_pct', 'Voltage Fluctuation (%)'),
    (10, 'overload', 'Overload Condition'),
    (11, 'transformer_fault', 'Transformer Fault'),
    (12, 'temperature_c', 'Temperature (°C)'),
    (13, 'humidity_pct', 'Humidity (%)'),
    (14, 'price_usd_kwh', 'Electricity Price (USD/kWh)'),
    (15, 'load_kw', 'Load (kW)')
) AS fields(place, column_name, wire_name)
