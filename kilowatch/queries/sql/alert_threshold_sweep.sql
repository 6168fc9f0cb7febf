WITH thresholds AS (
    SELECT step / 4 AS threshold_kw FROM range(20, 61) AS steps(step)
    WHERE EXISTS (SELECT * FROM checked_models WHERE kind = 'bundle')
), labelled AS (
    SELECT DISTINCT ON (reading_id) load_kw > 10 AS is_high, predicted_load_kw AS predicted
    FROM scored_readings WHERE by_current_bundle AND load_kw IS NOT NULL
)
SELECT threshold_kw,
    count(*) FILTER (predicted > threshold_kw AND is_high) AS hits,
    count(*) FILTER (predicted > threshold_kw AND NOT is_high) AS false_alarms,
    count(*) FILTER (predicted <= threshold_kw AND is_high) AS misses,
    count(*) FILTER (predicted <= threshold_kw AND NOT is_high) AS quiet,
    hits / nullif(hits + false_alarms, 0) AS alert_precision,
    hits / nullif(hits + misses, 0) AS alert_recall
FROM thresholds LEFT JOIN labelled ON true GROUP BY threshold_kw
