WITH marked AS (
    SELECT message_id, sent.meter_id, sent.received_at, decoded.received_at IS NULL AS is_malformed,
        sent.received_at > read_at + INTERVAL 10 MINUTE AS is_late,
        sent.received_at > lag(sent.received_at) OVER meter + INTERVAL 5 MINUTE AS follows_silence
    FROM meter_messages AS sent LEFT JOIN decoded_messages AS decoded USING (message_id)
    WHERE sent.meter_id IS NOT NULL
    WINDOW meter AS (PARTITION BY sent.meter_id ORDER BY sent.received_at, message_id)
), numbered AS (
    SELECT *, count(*) FILTER (follows_silence)
        OVER (PARTITION BY meter_id ORDER BY received_at, message_id) AS session_no
    FROM marked
)
SELECT meter_id, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS messages,
    count(*) FILTER (is_malformed) AS malformed, count(*) FILTER (is_late) AS late
FROM numbered GROUP BY meter_id, session_no
