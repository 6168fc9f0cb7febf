WITH vectors AS (
    SELECT reading_id, list(value ORDER BY place) AS numbers,
        arg_min(column_name, place) FILTER (value IS NULL AND place < 15) AS first_missing
    FROM (SELECT DISTINCT reading_id, column_name, value FROM reading_cells)
    JOIN field_names USING (column_name) GROUP BY reading_id
)
SELECT reading_id,
    CASE WHEN numbers[15] IS NULL THEN 'no_label'
        WHEN first_missing IS NOT NULL THEN 'bad_feature' ELSE 'kept' END AS outcome,
    first_missing, if(outcome = 'kept', numbers[:14], NULL) AS features,
    if(outcome = 'kept', numbers[15], NULL) AS label
FROM vectors
