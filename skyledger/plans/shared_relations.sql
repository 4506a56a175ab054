-- Relations that the defining SQL of the named queries builds on. Timestamps are UTC, without a zone.
WITH
valid_reports AS (
    SELECT
        * EXCLUDE (landed_at),
        make_timestamp(epoch_us(landed_at)) AS landed_at,
        CASE WHEN event_time BETWEEN -62135596800 AND 253402300799
             THEN make_timestamp(event_time * 1000000) END AS event_timestamp,
        CASE WHEN time_position BETWEEN -62135596800 AND 253402300799
             THEN make_timestamp(time_position * 1000000) END AS position_timestamp,
        CASE WHEN last_contact BETWEEN -62135596800 AND 253402300799
             THEN make_timestamp(last_contact * 1000000) END AS last_contact_timestamp
    FROM raw_events
    WHERE icao24 IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
timed_reports AS (
    SELECT * FROM valid_reports WHERE event_timestamp IS NOT NULL
),
cleaned AS (
    SELECT * EXCLUDE (landed_at) REPLACE (upper(trim(callsign, ' ')) AS callsign, trim(origin_country, ' ') AS origin_country)
    FROM (
        SELECT * FROM valid_reports
        QUALIFY row_number() OVER (
            PARTITION BY icao24, event_time
            ORDER BY last_contact DESC NULLS LAST, callsign DESC NULLS LAST, origin_country DESC NULLS LAST,
                time_position DESC NULLS LAST, longitude DESC NULLS LAST, latitude DESC NULLS LAST,
                baro_altitude DESC NULLS LAST, on_ground DESC NULLS LAST, velocity DESC NULLS LAST,
                true_track DESC NULLS LAST, vertical_rate DESC NULLS LAST, geo_altitude DESC NULLS LAST,
                squawk DESC NULLS LAST
        ) = 1
    )
),
track_points AS (
    SELECT * FROM cleaned WHERE event_timestamp IS NOT NULL
),
newest AS (
    SELECT * FROM cleaned
    QUALIFY row_number() OVER (
        PARTITION BY icao24 ORDER BY event_timestamp DESC NULLS LAST, event_time DESC NULLS LAST
    ) = 1
),
metrics AS (
    SELECT
        CAST(event_timestamp AS DATE) AS event_date,
        origin_country,
        count(*) AS total_observations,
        count(DISTINCT icao24) AS active_aircraft,
        -- Going through text takes a mean such as 1.005 away from zero, as Spark does.
        coalesce(round(TRY_CAST(avg(baro_altitude)::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE, avg(baro_altitude)) AS avg_baro_altitude,
        coalesce(round(TRY_CAST(avg(geo_altitude)::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE, avg(geo_altitude)) AS avg_geo_altitude,
        coalesce(round(TRY_CAST(avg(velocity)::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE, avg(velocity)) AS avg_velocity
    FROM cleaned
    GROUP BY ALL
),
kept_aircraft AS (
    SELECT * FROM stored_aircraft
    WHERE icao24 IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY icao24 ORDER BY callsign DESC NULLS LAST, origin_country DESC NULLS LAST
    ) = 1
),
quality_checks("check", failed_records) AS (
    SELECT 'Silver - NULL ICAO24', count(*) FROM stored_observations WHERE icao24 IS NULL
    UNION ALL
    SELECT 'Silver - NULL event timestamp', count(*) FROM stored_observations WHERE event_timestamp IS NULL
    UNION ALL
    SELECT 'Silver - Invalid latitude', count(*) FROM stored_observations WHERE abs(latitude) > 90
    UNION ALL
    SELECT 'Silver - Invalid longitude', count(*) FROM stored_observations WHERE abs(longitude) > 180
    UNION ALL
    SELECT 'Silver - Duplicate observations', count(*)
    FROM (SELECT 1 FROM stored_observations GROUP BY icao24, event_time HAVING count(*) > 1)
    UNION ALL
    SELECT 'Gold Positions - NULL ICAO24', count(*) FROM stored_positions WHERE icao24 IS NULL
    UNION ALL
    SELECT 'Gold Positions - NULL event timestamp', count(*) FROM stored_positions WHERE event_timestamp IS NULL
    UNION ALL
    SELECT 'Gold Positions - Invalid latitude', count(*) FROM stored_positions WHERE abs(latitude) > 90
    UNION ALL
    SELECT 'Gold Positions - Invalid longitude', count(*) FROM stored_positions WHERE abs(longitude) > 180
    UNION ALL
    SELECT 'Gold Positions - Duplicate positions', count(*)
    FROM (SELECT 1 FROM stored_positions GROUP BY icao24, event_timestamp HAVING count(*) > 1)
    UNION ALL
    SELECT 'Dim Aircraft - NULL ICAO24', count(*) FROM stored_aircraft WHERE icao24 IS NULL
    UNION ALL
    SELECT 'Dim Aircraft - Duplicate ICAO24', count(*)
    FROM (SELECT 1 FROM stored_aircraft GROUP BY icao24 HAVING count(*) > 1)
    UNION ALL
    SELECT 'Gold Metrics - NULL event date', count(*) FROM stored_metrics WHERE event_date IS NULL
    UNION ALL
    SELECT 'Gold Metrics - Negative observations', count(*) FROM stored_metrics WHERE total_observations < 0
    UNION ALL
    SELECT 'Gold Metrics - Negative aircraft count', count(*) FROM stored_metrics WHERE active_aircraft < 0
    UNION ALL
    SELECT 'Gold Metrics - Negative average velocity', count(*) FROM stored_metrics WHERE avg_velocity < 0
),
-- Each point beside the aircraft's previous one: among all points, and among those with a ground flag.
steps AS (
    SELECT
        *,
        event_time - previous.event_time AS seconds,
        CASE WHEN previous IS NOT NULL THEN 2 * 6371 * asin(least(1, sqrt(
            pow(sin(radians(latitude - previous.latitude) / 2), 2)
            + cos(radians(latitude)) * cos(radians(previous.latitude)) * pow(sin(radians(longitude - previous.longitude) / 2), 2)
        ))) END AS km
    FROM (
        SELECT *, lag(struct_pack(event_time, event_timestamp, latitude, longitude, baro_altitude, on_ground))
            OVER (PARTITION BY among, icao24 ORDER BY event_time) AS previous
        FROM (
            SELECT *, 'all' AS among FROM track_points
            UNION ALL
            SELECT *, 'flagged' FROM track_points WHERE on_ground IS NOT NULL
        )
    )
),
completed_trips AS (
    SELECT
        icao24,
        floor(departure.latitude * 4)::INTEGER AS from_lat_cell,
        floor(departure.longitude * 4)::INTEGER AS from_lon_cell,
        floor(latitude * 4)::INTEGER AS to_lat_cell,
        floor(longitude * 4)::INTEGER AS to_lon_cell,
        event_time - departure.event_time AS seconds
    FROM (
        SELECT
            *,
            max(CASE WHEN previous.on_ground THEN previous END) OVER so_far AS departure,
            max(CASE WHEN seconds > 900 THEN event_time END) OVER so_far AS last_pause_end
        FROM steps
        WHERE among = 'flagged'
        WINDOW so_far AS (PARTITION BY icao24 ORDER BY event_time)
    )
    WHERE on_ground AND NOT previous.on_ground AND departure.event_time >= coalesce(last_pause_end, departure.event_time)
),
landed_lines AS (
    SELECT * FROM (
        SELECT file_name, make_timestamp(epoch_us(landed_at)) AS landed_at, unnest(string_split(file_text, chr(10))) AS line
        FROM landing_files
    )
    WHERE trim(line, ' ') <> ''
),
-- The events in topic payloads and in landed lines. A value of the wrong JSON type is null.
decoded AS (
    SELECT
        origin,
        CASE WHEN json_type(doc, 'event_time') LIKE '%BIGINT' THEN TRY_CAST(doc ->> 'event_time' AS BIGINT) END AS event_time,
        doc ->> 'icao24' AS icao24,
        doc ->> 'callsign' AS callsign,
        doc ->> 'origin_country' AS origin_country,
        CASE WHEN json_type(doc, 'time_position') LIKE '%BIGINT' THEN TRY_CAST(doc ->> 'time_position' AS BIGINT) END AS time_position,
        CASE WHEN json_type(doc, 'last_contact') LIKE '%BIGINT' THEN TRY_CAST(doc ->> 'last_contact' AS BIGINT) END AS last_contact,
        TRY_CAST((doc -> 'longitude')::VARCHAR AS DOUBLE) AS longitude,
        TRY_CAST((doc -> 'latitude')::VARCHAR AS DOUBLE) AS latitude,
        TRY_CAST((doc -> 'baro_altitude')::VARCHAR AS DOUBLE) AS baro_altitude,
        CASE WHEN json_type(doc, 'on_ground') = 'BOOLEAN' THEN (doc ->> 'on_ground') = 'true' END AS on_ground,
        TRY_CAST((doc -> 'velocity')::VARCHAR AS DOUBLE) AS velocity,
        TRY_CAST((doc -> 'true_track')::VARCHAR AS DOUBLE) AS true_track,
        TRY_CAST((doc -> 'vertical_rate')::VARCHAR AS DOUBLE) AS vertical_rate,
        TRY_CAST((doc -> 'geo_altitude')::VARCHAR AS DOUBLE) AS geo_altitude,
        doc ->> 'squawk' AS squawk
    FROM (
        SELECT origin, CASE WHEN try(json_type(content)) = 'OBJECT' THEN content END AS doc
        FROM (
            SELECT 'topic' AS origin, try(decode(payload)) AS content FROM topic_messages
            UNION ALL
            SELECT 'landing', line FROM landed_lines WHERE regexp_matches(line, '[^\s\pZ]')
        )
    )
),
answered_polls AS (
    SELECT *, CASE WHEN json_type(doc, 'states') = 'ARRAY' THEN json_extract(doc, '$.states[*]') ELSE [] END AS vectors
    FROM (
        SELECT *, CASE WHEN http_status < 400 AND try(json_type(body)) = 'OBJECT' THEN body END AS doc FROM poll_responses
    )
),
dated_polled_events AS (
    SELECT
        make_timestamp(epoch_us(polled_at)) AS polled_at,
        CASE WHEN regexp_full_match(poll_time, '-?\d+') THEN TRY_CAST(poll_time AS BIGINT) END AS event_time,
        state ->> 0 AS icao24,
        regexp_replace(nullif(state ->> 1, ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS callsign,
        state ->> 2 AS origin_country,
        CASE WHEN regexp_full_match(state ->> 3, '-?\d+') THEN TRY_CAST(state ->> 3 AS BIGINT) END AS time_position,
        CASE WHEN regexp_full_match(state ->> 4, '-?\d+') THEN TRY_CAST(state ->> 4 AS BIGINT) END AS last_contact,
        TRY_CAST(state ->> 5 AS DOUBLE) AS longitude,
        TRY_CAST(state ->> 6 AS DOUBLE) AS latitude,
        TRY_CAST(state ->> 7 AS DOUBLE) AS baro_altitude,
        TRY_CAST(state ->> 8 AS BOOLEAN) AS on_ground,
        TRY_CAST(state ->> 9 AS DOUBLE) AS velocity,
        TRY_CAST(state ->> 10 AS DOUBLE) AS true_track,
        TRY_CAST(state ->> 11 AS DOUBLE) AS vertical_rate,
        TRY_CAST(state ->> 13 AS DOUBLE) AS geo_altitude,
        state ->> 14 AS squawk
    FROM (SELECT polled_at, doc ->> 'time' AS poll_time, unnest(vectors) AS state FROM answered_polls)
    WHERE json_array_length(state) >= 15
),
polled_events AS (
    SELECT * EXCLUDE (polled_at) FROM dated_polled_events
)
