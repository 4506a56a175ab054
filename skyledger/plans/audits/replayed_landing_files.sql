SELECT
    file_name,
    count(*) AS line_count,
    count(*) FILTER (earliest.file_name <> file_name) AS replayed_lines,
    bool_and(earliest.file_name <> file_name) AS fully_replayed,
    min(earliest).file_name AS first_source
FROM (SELECT *, min(struct_pack(landed_at, file_name)) OVER (PARTITION BY line) AS earliest FROM landed_lines)
GROUP BY file_name
HAVING replayed_lines > 0
