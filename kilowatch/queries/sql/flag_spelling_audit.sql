-- DuckDB respells numbers, so this cannot tell 1.00 from 1.0 as the query does.
WITH spellings AS (
    SELECT meter_id, column_name AS flag,
        if(json_type IN ('ARRAY', 'OBJECT'), '(nested)', coalesce(text, '(none)')) AS spelling
    FROM (
        SELECT *, wire_name AS field FROM checked_messages, field_names
        WHERE object IS NOT NULL AND place IN (10, 11)
    ) LEFT JOIN message_entries USING (message_id, field)
)
SELECT flag, spelling, (spelling IN ('1', 'Yes', 'YES', 'True', 'true', 'Y'))::DOUBLE AS decoded,
    decoded = 0 AND lower(trim(spelling, ' ')) IN ('1', '1.0', 'yes', 'true', 'y') AS suspect,
    count(*) AS messages, count(DISTINCT meter_id) AS meters
FROM spellings GROUP BY flag, spelling
