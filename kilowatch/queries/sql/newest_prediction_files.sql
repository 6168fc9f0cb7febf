SELECT meter_id, file_id, modified_at, strlen(content)::INT AS bytes
FROM data_files
QUALIFY row_number() OVER (
    PARTITION BY meter_id ORDER BY modified_at DESC NULLS LAST, file_id DESC
) <= 200
