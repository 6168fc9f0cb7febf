WITH reasons AS (
    SELECT sent.meter_id, sent.received_at,
        CASE WHEN coalesce(octet_length(sent.payload), 0) = 0 THEN 'empty_payload'
            WHEN try(decode(sent.payload)) IS NULL THEN 'not_utf8'
            WHEN sent.object IS NULL THEN 'not_a_json_object'
            WHEN sent.meter_id IS NULL THEN 'no_meter'
            WHEN read_at IS NULL THEN 'invalid_time' END AS reason
    FROM checked_messages AS sent LEFT JOIN decoded_messages USING (message_id)
)
SELECT meter_id, reason, count(*) AS messages, max(received_at) AS last_received_at,
    count(*) / sum(count(*)) OVER (PARTITION BY meter_id) AS share
FROM reasons GROUP BY meter_id, reason
QUALIFY reason IS NOT NULL
