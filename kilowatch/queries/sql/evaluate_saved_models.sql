SELECT model_id, kind, if(kind = 'unusable', NULL, count(error)) AS row_count,
    sqrt(avg(error ** 2)) AS rmse_kw, avg(abs(error)) AS mae_kw,
    if(min(load_kw) < max(load_kw), 1 - avg(error ** 2) / var_pop(load_kw), NULL) AS r2
FROM checked_models LEFT JOIN scored_readings USING (model_id) GROUP BY model_id, kind
