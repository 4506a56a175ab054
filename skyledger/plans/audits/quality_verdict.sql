SELECT CASE WHEN count(*) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, count(*) AS failed_checks
FROM quality_checks
WHERE failed_records > 0
