SELECT
    date_trunc('hour', event_timestamp) AS hour_start,
    count(*) AS observations,
    count(*) FILTER (position_timestamp IS NULL) AS unknown_position_time,
    count(*) FILTER (date_diff('second', position_timestamp, event_timestamp) > 60) AS stale_positions,
    count(*) FILTER (date_diff('second', last_contact_timestamp, event_timestamp) > 60) AS stale_contacts,
    max(date_diff('second', position_timestamp, event_timestamp)) AS max_position_age
FROM track_points
GROUP BY ALL
