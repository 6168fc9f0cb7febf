-- The folder entries that hold predictions.
SELECT * FROM prediction_files
WHERE coalesce(entry_type, '') IN ('FILE', '')
    AND regexp_full_match(file_name, '(?s)[^_.].*\.[jJ][sS][oO][nN]')
