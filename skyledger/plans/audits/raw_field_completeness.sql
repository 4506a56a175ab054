WITH as_text AS (
    SELECT CAST(make_timestamp(epoch_us(landed_at)) AS DATE) AS landed_date, COLUMNS(* EXCLUDE (landed_at))::VARCHAR
    FROM raw_events
),
counted AS (
    SELECT
        landed_date,
        field_name,
        count(*) AS total_rows,
        count(*) FILTER (content IS NULL) AS null_rows,
        count(*) FILTER (
            CASE WHEN field_name IN ('icao24', 'callsign', 'origin_country', 'squawk')
                 THEN trim(content, ' ') = '' ELSE ltrim(content, '-') IN ('nan', 'inf') END
        ) AS unusable_rows
    FROM as_text UNPIVOT INCLUDE NULLS (content FOR field_name IN (COLUMNS(* EXCLUDE (landed_date))))
    GROUP BY ALL
)
SELECT *, (total_rows - null_rows - unusable_rows) / total_rows AS filled_share FROM counted
