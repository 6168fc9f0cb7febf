-- The lines of data files that are JSON objects; `written` counts them in write order.
WITH lines AS (
    SELECT file_id, meter_id, modified_at, line_no::INT AS line_no, line AS object
    FROM data_files,
        unnest(regexp_split_to_array(content, '\r?\n')) WITH ORDINALITY AS split(line, line_no)
), objects AS MATERIALIZED (
    SELECT * FROM lines WHERE try(json_type(object)) = 'OBJECT'
), entries AS (
    SELECT file_id, line_no, entry.key AS field, entry.type AS json_type, entry.value ->> '$' AS text,
        CASE WHEN json_type IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(try_cast(text AS DOUBLE))
            THEN try_cast(text AS DOUBLE) END AS number
    FROM objects, json_each(object) AS entry
), fields AS (
    SELECT file_id, line_no, meter_id, modified_at,
        any_value(text) FILTER (field = 'Timestamp') AS timestamp_text,
        any_value(number) FILTER (field = 'Voltage (V)') AS voltage_v,
        any_value(number) FILTER (field = 'Current (A)') AS current_a,
        any_value(number) FILTER (field = 'Power Consumption (kW)') AS power_kw,
        any_value(number) FILTER (field = 'Reactive Power (kVAR)') AS reactive_kvar,
        any_value(number) FILTER (field = 'Power Factor') AS power_factor,
        any_value(number) FILTER (field = 'Solar Power (kW)') AS solar_kw,
        any_value(number) FILTER (field = 'Wind Power (kW)') AS wind_kw,
        any_value(number) FILTER (field = 'Grid Supply (kW)') AS grid_kw,
        any_value(number) FILTER (field = 'Voltage Fluctuation (%)') AS volt_fluct_pct,
        any_value(number) FILTER (field = 'Overload Condition') AS overload,
        any_value(number) FILTER (field = 'Transformer Fault') AS transformer_fault,
        any_value(number) FILTER (field = 'Temperature (°C)') AS temperature_c,
        any_value(number) FILTER (field = 'Humidity (%)') AS humidity_pct,
        any_value(number) FILTER (field = 'Electricity Price (USD/kWh)') AS price_usd_kwh,
        any_value(number) FILTER (field = 'Predicted Load (kW)') AS predicted_load_kw
    FROM objects LEFT JOIN entries USING (file_id, line_no) GROUP BY ALL
)
SELECT *,
    CASE WHEN regexp_full_match(trim(timestamp_text, ' '),
        '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?'
        || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?')
    THEN try_cast(regexp_extract(timestamp_text, '\d.{18}[.\d]*') AS TIMESTAMP)
        - coalesce(try_cast(regexp_extract(timestamp_text, '[+-]\d\d:\d\d').ltrim('+')
            .nullif('') AS INTERVAL), INTERVAL 0 SECOND)
    END AS read_at,
    coalesce(predicted_load_kw, 0) AS load_or_zero,
    row_number() OVER (ORDER BY modified_at NULLS FIRST, file_id, line_no) AS written
FROM fields
