WITH complete AS (
    SELECT row_no, column_name, value FROM reading_cells
    QUALIFY count(value) OVER (PARTITION BY row_no) = 15
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY column_name ORDER BY value)
        + (count(*) OVER (PARTITION BY column_name, value) - 1) / 2 AS mid_rank
    FROM complete
), found AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) AS pairs,
        min(a.value) < max(a.value) AND min(b.value) < max(b.value) AS both_vary,
        corr(a.value, b.value) AS linear, corr(a.mid_rank, b.mid_rank) AS by_rank
    FROM ranked AS a JOIN ranked AS b USING (row_no) GROUP BY ALL
)
SELECT a.column_name AS column_a, b.column_name AS column_b, coalesce(pairs, 0) AS row_count,
    if(both_vary, linear, NULL) AS pearson, if(both_vary, by_rank, NULL) AS spearman
FROM field_names AS a JOIN field_names AS b ON a.place < b.place
LEFT JOIN found ON a.column_name = found.column_a AND b.column_name = found.column_b
