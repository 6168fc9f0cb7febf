WITH timed AS (
    SELECT *, least(epoch_us(lead(read_at) OVER meter) - epoch_us(read_at), 9e8) / 3.6e9 AS hours
    FROM current_readings WINDOW meter AS (PARTITION BY meter_id ORDER BY read_at)
)
SELECT meter_id, read_at::DATE AS read_date, sum(hours) AS covered_hours,
    sum(hours * power_kw) AS energy_kwh, sum(hours * (solar_kw + wind_kw)) AS renewable_kwh,
    sum(hours * grid_kw) AS grid_kwh, sum(hours * grid_kw * price_usd_kwh) AS cost_usd
FROM timed WHERE power_kw + solar_kw + wind_kw + grid_kw + price_usd_kwh IS NOT NULL GROUP BY ALL
