SELECT * REPLACE (
    make_timestamp(epoch_us(event_timestamp)) AS event_timestamp,
    make_timestamp(epoch_us(position_timestamp)) AS position_timestamp,
    make_timestamp(epoch_us(last_contact_timestamp)) AS last_contact_timestamp
)
FROM stored_observations
UNION ALL
SELECT * FROM cleaned AS c
WHERE NOT EXISTS (
    SELECT 1 FROM stored_observations AS s WHERE s.icao24 = c.icao24 AND s.event_time IS NOT DISTINCT FROM c.event_time
)
