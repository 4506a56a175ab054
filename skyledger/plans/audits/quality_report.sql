SELECT * FROM quality_checks
