SELECT meter_id, read_at, reading_id, loaded_at, versions,
    voltage_v, current_a, power_kw, reactive_kvar, power_factor, solar_kw, wind_kw, grid_kw,
    volt_fluct_pct, overload, transformer_fault, temperature_c, humidity_pct, price_usd_kwh,
    load_kw
FROM current_readings JOIN (
    SELECT meter_id, read_at, count(DISTINCT reading_id) AS versions FROM meter_readings GROUP BY ALL
) USING (meter_id, read_at)
