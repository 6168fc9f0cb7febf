SELECT DISTINCT reading_id, column_name, meter_id, filled AS original_value, capped AS capped_value,
    if(filled < low, 'low', 'high') AS side
FROM cleaned_cells WHERE filled < low OR filled > high
