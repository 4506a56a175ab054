SELECT * FROM metrics ORDER BY event_date DESC NULLS LAST, active_aircraft DESC, origin_country NULLS LAST LIMIT 20
