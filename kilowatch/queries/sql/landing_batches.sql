WITH numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY shard_id ORDER BY shard_offset) + 19) // 20 AS batch_no
    FROM checked_messages WHERE object IS NOT NULL
)
SELECT shard_id, batch_no, count(*)::INT AS messages, count(*) = 20 AS complete,
    min(shard_offset) AS first_offset, max(shard_offset) AS last_offset,
    sum(octet_length(payload))::BIGINT AS payload_bytes,
    'batch_' || floor(epoch(max(received_at)))::BIGINT || '.json' AS file_name
FROM numbered GROUP BY shard_id, batch_no
