SELECT meter_id, column_name,
    count(value) AS present_values, count(row_no) - count(value) AS missing_values,
    avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS minimum, max(value) AS maximum
FROM reading_cells WHERE meter_id IS NOT NULL GROUP BY ALL
