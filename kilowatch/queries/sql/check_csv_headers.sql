SELECT export_id,
    (SELECT count(*) FROM csv_lines WHERE export_id = file.export_id AND line_no > 1) AS record_count,
    CASE WHEN len(names) = 0 THEN 'empty'
        WHEN 'Timestamp' NOT IN names THEN 'no_timestamp'
        WHEN 'Power Consumption (kW)' NOT IN names THEN 'no_power'
        ELSE 'ok' END AS verdict,
    (SELECT count(*)::INT FROM field_names WHERE place < 15 AND wire_name NOT IN names)
        AS absent_features,
    (SELECT count(*)::INT FROM field_names
        WHERE wire_name IN names AND 'Power Consumption (kW)' IN names AND column_name IN (
            'temperature_c', 'solar_kw', 'wind_kw', 'humidity_pct', 'price_usd_kwh')
    ) AS correlation_pairs,
    coalesce([name FOR name IN [
        'target', 'Global_active_power', 'global_active_power', 'consumption', 'load'
    ] IF name IN names][1], names[-1]) AS target_column
FROM csv_headers AS file
