-- The last loaded row for every meter and time.
SELECT * FROM finite_readings WHERE meter_id IS NOT NULL AND read_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY meter_id, read_at ORDER BY loaded_at DESC, reading_id DESC) = 1
