-- Every saved model with its kind.
SELECT *, CASE
    WHEN (feature_names = (SELECT list(wire_name ORDER BY place)[:14] FROM field_names)
        AND len(coefficients) = 14
        AND len([c FOR c IN list_append(coefficients, intercept) IF isfinite(c)]) = 15) IS NOT TRUE
        THEN 'unusable'
    WHEN cleaning IS NULL THEN 'plain'
    WHEN len(cleaning) = 15 AND len([e FOR e IN cleaning
        IF isfinite(e.fill) AND isfinite(e.low) AND isfinite(e.high) AND isfinite(e.center)
            AND isfinite(e.spread) AND e.low <= e.high AND e.spread > 0]) = 15 THEN 'bundle'
    ELSE 'unusable' END AS kind
FROM load_models
