WITH texts AS (
    SELECT head.export_id, column_no, column_name, line_no,
        nullif(trim(cells[column_no], ' '), '') AS cell
    FROM (
        SELECT * FROM csv_headers, unnest(names) WITH ORDINALITY AS header(column_name, column_no)
    ) AS head LEFT JOIN csv_lines AS body ON head.export_id = body.export_id AND line_no > 1
), typed AS (
    SELECT *, regexp_full_match(cell, '[+-]?\d+') AS is_whole,
        regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') OR cell = 'NaN' AS is_real,
        CASE WHEN regexp_full_match(trim(cell, ' '),
            '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?'
            || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?')
        THEN try_cast(regexp_extract(cell, '\d.{18}[.\d]*') AS TIMESTAMP)
            - coalesce(try_cast(regexp_extract(cell, '[+-]\d\d:\d\d').ltrim('+')
                .nullif('') AS INTERVAL), INTERVAL 0 SECOND)
        END IS NOT NULL AS is_time
    FROM texts
)
SELECT export_id, column_no::INT AS column_no, column_name,
    CASE count(cell) WHEN 0 THEN 'string'
        WHEN count(try_cast(cell AS INT)) FILTER (is_whole) THEN 'int'
        WHEN count(try_cast(cell AS BIGINT)) FILTER (is_whole) THEN 'bigint'
        WHEN count(*) FILTER (is_real) THEN 'double'
        WHEN count(*) FILTER (is_time) THEN 'timestamp'
        ELSE 'string' END AS inferred_type,
    count(cell) AS filled_cells, count(line_no) - count(cell) AS empty_cells,
    inferred_type IN ('int', 'double') AS cleanable
FROM typed GROUP BY export_id, column_no, column_name
