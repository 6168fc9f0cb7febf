WITH measures AS (
    SELECT column_name FROM field_names WHERE place NOT IN (10, 11, 15)
), both_sides AS (
    SELECT column_name, value, false AS is_live FROM reading_cells WHERE value IS NOT NULL
    UNION ALL
    SELECT column_name, value, true FROM message_cells WHERE value IS NOT NULL
), totals AS (
    SELECT column_name,
        count(value) FILTER (NOT is_live) AS archive_values, count(value) FILTER (is_live) AS live_values,
        avg(value) FILTER (NOT is_live) AS m, stddev_samp(value) FILTER (NOT is_live) AS s,
        (avg(value) FILTER (is_live) - m) / s AS shift,
        live_values > 0 AND count(DISTINCT value) FILTER (NOT is_live) > 1 AS is_defined
    FROM measures LEFT JOIN both_sides USING (column_name) GROUP BY column_name
), binned AS (
    SELECT column_name, is_live, len([k FOR k IN range(-3, 4) IF value >= m + k * s]) AS bin
    FROM both_sides JOIN totals USING (column_name)
), shares AS (
    SELECT column_name, bin,
        (count(*) FILTER (NOT is_live) + 0.5) / (any_value(archive_values) + 4) AS was,
        (count(*) FILTER (is_live) + 0.5) / (any_value(live_values) + 4) AS live
    FROM (SELECT * FROM totals, range(8) AS bins(bin)) LEFT JOIN binned USING (column_name, bin)
    GROUP BY column_name, bin
)
SELECT column_name, archive_values, live_values, if(is_defined, shift, NULL) AS mean_shift,
    sum((live - was) * ln(live / was)) FILTER (is_defined) AS psi
FROM totals JOIN shares USING (column_name) GROUP BY ALL
