WITH named AS (SELECT * FROM metrics WHERE event_date IS NOT NULL AND origin_country IS NOT NULL)
SELECT
    m.event_date,
    m.origin_country,
    m.active_aircraft,
    (rank() OVER (PARTITION BY m.event_date ORDER BY m.active_aircraft DESC))::INTEGER AS day_rank,
    m.total_observations / sum(m.total_observations) OVER (PARTITION BY m.event_date) AS observation_share,
    m.active_aircraft - coalesce(eve.active_aircraft, 0) AS aircraft_change
FROM named AS m
LEFT JOIN named AS eve ON eve.origin_country = m.origin_country AND eve.event_date = m.event_date - 1
