WITH errors AS (
    SELECT made.meter_id, made.read_at::DATE AS read_date,
        if(seen.read_at >= made.read_at - INTERVAL 15 MINUTE, load_kw - predicted_load_kw, NULL)
            AS error
    FROM (SELECT * FROM final_predictions WHERE predicted_load_kw IS NOT NULL) AS made
    ASOF LEFT JOIN (SELECT * FROM current_readings WHERE load_kw IS NOT NULL) AS seen
        ON made.meter_id = seen.meter_id AND made.read_at >= seen.read_at
)
SELECT meter_id, read_date, count(*) AS predictions, count(error) AS matched,
    avg(error) AS bias_kw, sqrt(avg(error ** 2)) AS rmse_kw
FROM errors GROUP BY ALL
