WITH
judged(table_name, section, is_invalid, row_key) AS (
    SELECT 'stored_observations', 'Silver',
        icao24 IS NULL OR event_timestamp IS NULL OR abs(latitude) > 90 OR abs(longitude) > 180,
        dense_rank() OVER (ORDER BY icao24, event_time)
    FROM stored_observations
    UNION ALL
    SELECT 'stored_positions', 'Gold Positions',
        icao24 IS NULL OR event_timestamp IS NULL OR abs(latitude) > 90 OR abs(longitude) > 180,
        dense_rank() OVER (ORDER BY icao24, event_timestamp)
    FROM stored_positions
    UNION ALL
    SELECT 'stored_aircraft', 'Dim Aircraft', icao24 IS NULL, dense_rank() OVER (ORDER BY icao24) FROM stored_aircraft
    UNION ALL
    SELECT 'stored_metrics', 'Gold Metrics',
        event_date IS NULL OR total_observations < 0 OR active_aircraft < 0 OR avg_velocity < 0, row_number() OVER ()
    FROM stored_metrics
),
sections(table_name, section) AS (
    VALUES ('stored_observations', 'Silver'), ('stored_positions', 'Gold Positions'),
        ('stored_aircraft', 'Dim Aircraft'), ('stored_metrics', 'Gold Metrics')
),
counted AS (
    SELECT
        table_name,
        section,
        count(row_key) AS rows_before,
        count(*) FILTER (is_invalid) AS invalid_rows,
        count(DISTINCT row_key) FILTER (is_invalid IS NOT TRUE) AS rows_after
    FROM sections LEFT JOIN judged USING (table_name, section)
    GROUP BY ALL
)
SELECT
    table_name, rows_before, invalid_rows, rows_before - invalid_rows - rows_after AS surplus_rows, rows_after,
    (SELECT count(*) FROM quality_checks WHERE starts_with("check", section) AND failed_records > 0) AS failed_checks_before,
    0::BIGINT AS failed_checks_after
FROM counted
