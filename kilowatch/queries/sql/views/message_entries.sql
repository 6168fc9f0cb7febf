-- The top-level keys of the well-formed messages.
SELECT message_id, entry.key AS field, entry.type AS json_type, entry.value ->> '$' AS text,
    CASE WHEN json_type IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(try_cast(text AS DOUBLE))
        THEN try_cast(text AS DOUBLE) END AS number
FROM checked_messages, json_each(object) AS entry
