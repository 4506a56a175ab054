SELECT * EXCLUDE (origin) FROM decoded WHERE origin = 'landing'
