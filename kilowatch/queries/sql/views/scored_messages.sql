-- Every well-formed message under every usable model.
SELECT message_id, meter_id, received_at, read_at, model_id, kind, is_current,
    (any_value(intercept)
        + sum(coefficient * (least(greatest(coalesce(value, fill), low), high) - center) / spread))
        * any_value(label_spread) + any_value(label_center) AS predicted_load_kw,
    any_value(intercept) + sum(coefficient * coalesce(value, 0)) AS raw_score,
    count(*) FILTER (value IS NULL)::INT AS filled_features,
    count(*) FILTER (coalesce(value, fill) NOT BETWEEN low AND high)::INT AS capped_features
FROM message_cells JOIN model_terms USING (column_name) GROUP BY ALL
