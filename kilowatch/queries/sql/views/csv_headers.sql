-- Every CSV file's column names, and whether it is a standard file.
SELECT file.export_id, coalesce(cells, []) AS names,
    line = (SELECT 'Timestamp,' || string_agg(wire_name, ',' ORDER BY place) FROM field_names)
        AS is_standard
FROM csv_exports AS file LEFT JOIN csv_lines AS head ON file.export_id = head.export_id AND line_no = 1
