-- One row per record and numeric column of the files that have a time column.
WITH sources AS (
    SELECT export_id, is_standard, column_name, list_position(names, 'Timestamp') AS time_place,
        list_position(names, if(place < 15, wire_name, [name FOR name IN [
            'target', 'Global_active_power', 'global_active_power', 'consumption', 'load', wire_name
        ] IF name IN names][1])) AS cell_place
    FROM csv_headers, field_names WHERE 'Timestamp' IN names
), texts AS (
    SELECT export_id, line_no, meter_id, is_standard, column_name,
        cells[time_place] AS time_text, cells[cell_place] AS cell
    FROM csv_lines JOIN sources USING (export_id) WHERE line_no > 1
)
SELECT * EXCLUDE (time_text),
    CASE WHEN regexp_full_match(trim(time_text, ' '),
        '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?'
        || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?')
    THEN try_cast(regexp_extract(time_text, '\d.{18}[.\d]*') AS TIMESTAMP)
        - coalesce(try_cast(regexp_extract(time_text, '[+-]\d\d:\d\d').ltrim('+')
            .nullif('') AS INTERVAL), INTERVAL 0 SECOND)
    END AS read_at,
    CASE WHEN column_name IN ('overload', 'transformer_fault')
        THEN if(regexp_full_match(cell, ' *[+-]?\d+ *'), try_cast(cell AS INT), NULL)
        WHEN regexp_full_match(trim(cell, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(cell AS DOUBLE))
        THEN try_cast(cell AS DOUBLE)
    END AS value
FROM texts
