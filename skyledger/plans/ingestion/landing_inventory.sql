SELECT file_name, strlen(file_text) AS size_bytes, date_trunc('second', make_timestamp(epoch_us(landed_at))) AS modified_at
FROM landing_files
