-- The well-formed messages as typed readings.
WITH fields AS (
    SELECT message_id, any_value(text) FILTER (field = 'Timestamp') AS timestamp_text,
        any_value(number) FILTER (field = 'Voltage (V)') AS voltage_v,
        any_value(number) FILTER (field = 'Current (A)') AS current_a,
        any_value(number) FILTER (field = 'Power Consumption (kW)') AS power_kw,
        any_value(number) FILTER (field = 'Reactive Power (kVAR)') AS reactive_kvar,
        any_value(number) FILTER (field = 'Power Factor') AS power_factor,
        any_value(number) FILTER (field = 'Solar Power (kW)') AS solar_kw,
        any_value(number) FILTER (field = 'Wind Power (kW)') AS wind_kw,
        any_value(number) FILTER (field = 'Grid Supply (kW)') AS grid_kw,
        any_value(number) FILTER (field = 'Voltage Fluctuation (%)') AS volt_fluct_pct,
        count(*) FILTER (field = 'Overload Condition' AND is_set)::DOUBLE AS overload,
        count(*) FILTER (field = 'Transformer Fault' AND is_set)::DOUBLE AS transformer_fault,
        any_value(number) FILTER (field = 'Temperature (°C)') AS temperature_c,
        any_value(number) FILTER (field = 'Humidity (%)') AS humidity_pct,
        any_value(number) FILTER (field = 'Electricity Price (USD/kWh)') AS price_usd_kwh
    FROM checked_messages LEFT JOIN (
        SELECT *, text IN ('1', 'Yes', 'YES', 'True', 'true', 'Y') AS is_set FROM message_entries
    ) USING (message_id)
    WHERE object IS NOT NULL GROUP BY message_id
)
SELECT message_id, meter_id, received_at,
    CASE WHEN regexp_full_match(trim(timestamp_text, ' '),
        '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?'
        || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?')
    THEN try_cast(regexp_extract(timestamp_text, '\d.{18}[.\d]*') AS TIMESTAMP)
        - coalesce(try_cast(regexp_extract(timestamp_text, '[+-]\d\d:\d\d').ltrim('+')
            .nullif('') AS INTERVAL), INTERVAL 0 SECOND)
    END AS read_at,
    fields.* EXCLUDE (message_id)
FROM meter_messages JOIN fields USING (message_id)
