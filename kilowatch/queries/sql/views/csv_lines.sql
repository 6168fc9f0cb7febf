-- The non-empty lines of the CSV files, cut into cells.
SELECT export_id, meter_id, line_no::INT AS line_no, line,
    [regexp_replace(cell, '^"(.*)"$', '\1')
        FOR cell IN regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1)] AS cells
FROM csv_exports,
    unnest(regexp_split_to_array(content, '\r?\n')) WITH ORDINALITY AS split(line, line_no)
WHERE line != ''
