WITH kept AS (
    SELECT meter_id, read_at, predicted_load_kw AS load FROM scored_messages
    WHERE kind = 'plain' AND is_current AND meter_id IS NOT NULL AND read_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY meter_id, read_at ORDER BY received_at DESC, message_id DESC) = 1
), compared AS (
    SELECT *, lag(load, 1, 0) OVER (PARTITION BY meter_id ORDER BY read_at) AS previous FROM kept
)
SELECT meter_id, count(*) AS predictions, max(read_at) AS latest_at,
    arg_max(load, read_at) AS last_value_kw, last_value_kw > 10 AS active,
    count(*) FILTER (load > 10 AND previous <= 10) AS alerts_raised
FROM compared GROUP BY meter_id
