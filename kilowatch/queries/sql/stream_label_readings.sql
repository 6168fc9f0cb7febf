WITH readings AS (
    SELECT * FROM decoded_messages WHERE meter_id IS NOT NULL AND read_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY meter_id, read_at ORDER BY received_at DESC, message_id DESC) = 1
), loads AS (
    SELECT meter_id, read_at, observation_id, if(isfinite(load_kw), load_kw, NULL) AS load_kw
    FROM observed_loads WHERE meter_id IS NOT NULL AND read_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY meter_id, read_at ORDER BY reported_at DESC, observation_id DESC) = 1
)
SELECT meter_id, read_at, message_id, observation_id,
    CASE WHEN message_id IS NULL THEN 'no_message' WHEN load_kw IS NULL THEN 'no_load'
        ELSE 'labelled' END AS status,
    voltage_v, current_a, power_kw, reactive_kvar, power_factor, solar_kw, wind_kw, grid_kw,
    volt_fluct_pct, overload, transformer_fault, temperature_c, humidity_pct, price_usd_kwh, load_kw
FROM readings FULL JOIN loads USING (meter_id, read_at)
