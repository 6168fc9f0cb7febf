WITH limits AS (
    SELECT column_name, meter_id, grouping(meter_id) = 1 AS is_fleet,
        avg(value) - 3 * stddev_samp(value) AS low, avg(value) + 3 * stddev_samp(value) AS high
    FROM reading_cells WHERE column_name IN ('voltage_v', 'current_a', 'power_kw', 'volt_fluct_pct')
    GROUP BY column_name, ROLLUP (meter_id) HAVING count(value) >= 30 AND min(value) < max(value)
)
SELECT message_id, live.column_name, live.meter_id, value,
    coalesce(own.low, fleet.low) AS low, coalesce(own.high, fleet.high) AS high,
    if(own.low IS NULL, 'fleet', 'meter') AS basis
FROM message_cells AS live
JOIN limits AS fleet ON fleet.is_fleet AND fleet.column_name = live.column_name
LEFT JOIN limits AS own ON own.meter_id = live.meter_id AND own.column_name = live.column_name
WHERE value NOT BETWEEN coalesce(own.low, fleet.low) AND coalesce(own.high, fleet.high)
