SELECT * EXCLUDE (timestamp_text), (12 - list_count([
    voltage_v, current_a, power_kw, reactive_kvar, power_factor, solar_kw, wind_kw, grid_kw,
    volt_fluct_pct, temperature_c, humidity_pct, price_usd_kwh
])::INT) AS missing_measures
FROM decoded_messages
