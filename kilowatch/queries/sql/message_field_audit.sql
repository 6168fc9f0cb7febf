WITH expected_keys AS (
    SELECT wire_name AS field FROM field_names WHERE place < 15 UNION ALL SELECT 'Timestamp'
), kinds AS (
    SELECT message_id, field, CASE
        WHEN number IS NOT NULL THEN 'number'
        WHEN json_type = 'DOUBLE' THEN 'not_finite'
        WHEN json_type = 'VARCHAR' THEN 'string'
        ELSE lower(json_type) END AS kind
    FROM message_entries
    UNION ALL
    SELECT message_id, field, 'absent'
    FROM (SELECT message_id, field FROM checked_messages, expected_keys WHERE object IS NOT NULL)
    ANTI JOIN message_entries USING (message_id, field)
)
SELECT field, kind, field IN (SELECT field FROM expected_keys) AS expected, count(*) AS messages,
    count(DISTINCT meter_id) AS meters, min(received_at) AS first_received_at
FROM kinds JOIN meter_messages USING (message_id) GROUP BY field, kind
