WITH entries AS (
    SELECT scored.*, timestamp_text
    FROM scored_messages AS scored JOIN decoded_messages USING (message_id)
    WHERE kind = 'plain' AND is_current
        AND scored.meter_id IS NOT NULL AND scored.read_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY scored.meter_id, timestamp_text
        ORDER BY scored.received_at DESC, message_id DESC) = 1
), kept AS (
    SELECT *, row_number() OVER (
        PARTITION BY meter_id ORDER BY read_at DESC, received_at DESC, message_id DESC) AS age
    FROM entries QUALIFY age <= 1000
)
SELECT meter_id, (max(age) OVER meter - age + 1)::INT AS row_no, message_id, timestamp_text,
    predicted_load_kw, arg_min(predicted_load_kw, age) OVER meter > 10 AS alert_active,
    (SELECT strftime(max(received_at), '%Y-%m-%dT%H:%M:%S') FROM meter_messages) AS alert_updated_at
FROM kept WINDOW meter AS (PARTITION BY meter_id)
