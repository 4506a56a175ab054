SELECT origin_country, count(*) AS total_observations
FROM cleaned
WHERE origin_country IS NOT NULL
GROUP BY ALL
ORDER BY total_observations DESC, origin_country
LIMIT 10
