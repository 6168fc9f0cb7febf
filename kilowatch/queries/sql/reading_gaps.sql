SELECT meter_id, lag(read_at) OVER (PARTITION BY meter_id ORDER BY read_at) AS gap_start,
    read_at AS gap_end,
    ceil((epoch_us(gap_end) - epoch_us(gap_start)) / 9e8)::BIGINT - 1 AS missed_slots
FROM (SELECT DISTINCT meter_id, read_at FROM meter_readings)
WHERE meter_id IS NOT NULL AND read_at IS NOT NULL
QUALIFY gap_end > gap_start + INTERVAL 15 MINUTE
