SELECT meter_id, count(*) AS messages, avg(raw_score) AS mean_raw,
    avg(predicted_load_kw) AS mean_proper_kw, avg(abs(raw_score - predicted_load_kw)) AS mean_abs_gap,
    count(*) FILTER (raw_score > 10 AND predicted_load_kw <= 10) AS false_alerts,
    count(*) FILTER (raw_score <= 10 AND predicted_load_kw > 10) AS missed_alerts
FROM scored_messages WHERE kind = 'bundle' AND is_current AND meter_id IS NOT NULL GROUP BY ALL
