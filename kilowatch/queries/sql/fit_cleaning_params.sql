SELECT column_name, count(row_no) - count(value) AS missing_values,
    if(column_name IN ('overload', 'transformer_fault'), trunc(avg(value)), avg(value)) AS fill,
    any_value(low) AS low, any_value(high) AS high,
    count(*) FILTER (filled != capped) AS capped_values,
    any_value(center) AS center, any_value(spread) AS spread
FROM field_names LEFT JOIN cleaned_cells USING (column_name) GROUP BY column_name
