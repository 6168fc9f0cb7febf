-- One row per well-formed message and feature.
SELECT * FROM decoded_messages UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    voltage_v, current_a, power_kw, reactive_kvar, power_factor, solar_kw, wind_kw, grid_kw,
    volt_fluct_pct, overload, transformer_fault, temperature_c, humidity_pct, price_usd_kwh
))
