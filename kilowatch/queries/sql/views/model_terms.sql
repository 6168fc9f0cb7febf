-- One row per usable model and feature. A plain model fills with 0 and scales nothing.
SELECT model_id, kind, intercept, column_name, coefficients[place] AS coefficient,
    dense_rank() OVER (PARTITION BY kind ORDER BY saved_at DESC, model_id DESC) = 1 AS is_current,
    coalesce(cleaning[place].fill, 0) AS fill, cleaning[place].low AS low, cleaning[place].high AS high,
    coalesce(cleaning[place].center, 0) AS center, coalesce(cleaning[place].spread, 1) AS spread,
    coalesce(cleaning[15].center, 0) AS label_center,
    coalesce(cleaning[15].spread, 1) AS label_spread
FROM checked_models, field_names WHERE kind != 'unusable' AND place < 15
