SELECT
    (SELECT count(*) FROM raw_events) AS total_events,
    (SELECT count(*) FROM cleaned) AS silver_events,
    (SELECT count(*) FROM cleaned) AS total_positions,
    (SELECT count(*) FROM newest) AS total_aircraft
