SELECT reading_id, meter_id, read_at, power_kw, count(*) OVER day_before AS baseline_count,
    avg(power_kw) OVER day_before AS baseline_mean,
    stddev_samp(power_kw) OVER day_before AS baseline_stddev,
    (power_kw - baseline_mean) / baseline_stddev AS z
FROM current_readings WHERE power_kw IS NOT NULL
WINDOW day_before AS (PARTITION BY meter_id ORDER BY date_trunc('hour', read_at)
    RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)
QUALIFY baseline_count >= 20 AND abs(z) > 3
    AND min(power_kw) OVER day_before < max(power_kw) OVER day_before
