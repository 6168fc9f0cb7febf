WITH counted AS (
    SELECT * FROM decoded_messages
    WHERE meter_id IS NOT NULL AND power_kw IS NOT NULL
        AND abs(epoch_us(received_at) - epoch_us(read_at)) <= 6e8
    QUALIFY row_number() OVER (PARTITION BY meter_id, read_at ORDER BY received_at, message_id) = 1
)
SELECT meter_id, time_bucket(INTERVAL 5 MINUTE, read_at) - to_minutes(earlier) AS window_start,
    count(*) AS readings, avg(power_kw) AS avg_load_kw, max(power_kw) AS peak_load_kw
FROM counted, unnest([0, 5, 10]) AS starts(earlier) GROUP BY ALL
