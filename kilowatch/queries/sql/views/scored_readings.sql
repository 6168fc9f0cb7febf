-- Every archive row under every usable model.
WITH predictions AS (
    SELECT row_no, model_id, kind = 'bundle' AND is_current AS by_current_bundle,
        (any_value(intercept)
        + sum(coefficient * (least(greatest(coalesce(value, fill), low), high) - center) / spread))
        * any_value(label_spread) + any_value(label_center) AS predicted_load_kw
    FROM reading_cells JOIN model_terms USING (column_name) GROUP BY ALL
)
SELECT *, load_kw - predicted_load_kw AS error FROM finite_readings JOIN predictions USING (row_no)
