SELECT meter_id, timestamp_text, read_at, predicted_load_kw, file_id,
    (row_number() OVER (PARTITION BY meter_id ORDER BY read_at DESC, written DESC))::INT
        AS newest_rank
FROM view_entries QUALIFY newest_rank <= 1000
