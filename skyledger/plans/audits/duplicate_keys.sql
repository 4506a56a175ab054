SELECT
    icao24,
    event_time,
    count(*) AS copies,
    count(DISTINCT struct_pack(
        callsign, origin_country, time_position, last_contact, longitude, latitude, baro_altitude, on_ground, velocity,
        true_track, vertical_rate, geo_altitude, squawk
    )) AS variants,
    make_timestamp(epoch_us(min(landed_at))) AS first_landed_at,
    make_timestamp(epoch_us(max(landed_at))) AS last_landed_at
FROM raw_events
GROUP BY ALL
HAVING count(*) > 1
