WITH meter_hours AS (
    SELECT meter_id, date_trunc('hour', read_at) AS hour_start, avg(power_kw) AS load
    FROM current_readings WHERE power_kw IS NOT NULL GROUP BY ALL
), fleet_hours AS (
    SELECT date_trunc('month', hour_start)::DATE AS month_start, hour_start,
        sum(load) AS demand_kw, count(*) AS meters, max(load) AS largest_meter_kw
    FROM meter_hours GROUP BY ALL
)
SELECT month_start,
    (row_number() OVER (PARTITION BY month_start ORDER BY demand_kw DESC, hour_start))::INT
        AS peak_rank,
    hour_start, demand_kw, meters, largest_meter_kw
FROM fleet_hours QUALIFY peak_rank <= 5
