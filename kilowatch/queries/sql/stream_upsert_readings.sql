SELECT meter_id, read_at, message_id, received_at,
    voltage_v, current_a, power_kw, reactive_kvar, power_factor, solar_kw, wind_kw, grid_kw,
    volt_fluct_pct, overload, transformer_fault, temperature_c, humidity_pct, price_usd_kwh
FROM decoded_messages WHERE meter_id IS NOT NULL AND read_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY meter_id, read_at ORDER BY received_at DESC, message_id DESC) = 1
