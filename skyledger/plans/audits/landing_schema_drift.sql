WITH documents AS (
    SELECT *, row_number() OVER () AS line_id, CASE WHEN try(json_type(line)) = 'OBJECT' THEN line END AS doc
    FROM landed_lines
),
fields AS (
    SELECT
        file_name,
        landed_at,
        entry.key AS field_name,
        CASE
            WHEN entry.type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(entry.type)
            WHEN entry.type = 'VARCHAR' THEN 'string'
            ELSE 'number'
        END AS json_type
    FROM documents, LATERAL json_each(doc) AS entry
    QUALIFY row_number() OVER (PARTITION BY line_id, entry.key ORDER BY entry.id DESC) = 1
    UNION ALL
    SELECT file_name, landed_at, NULL, 'malformed' FROM documents WHERE doc IS NULL
)
SELECT
    field_name,
    json_type,
    coalesce(field_name IN (
        'event_time', 'icao24', 'callsign', 'origin_country', 'time_position', 'last_contact', 'longitude', 'latitude',
        'baro_altitude', 'on_ground', 'velocity', 'true_track', 'vertical_rate', 'geo_altitude', 'squawk'
    ), false) AS declared,
    count(*) AS line_count,
    count(DISTINCT file_name) AS file_count,
    min(landed_at) AS first_landed_at,
    max(landed_at) AS last_landed_at
FROM fields
GROUP BY field_name, json_type
