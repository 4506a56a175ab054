SELECT 'day' AS grain, date_trunc('day', event_timestamp)::TIMESTAMP AS bucket_start, count(*) AS total_observations
FROM track_points
GROUP BY ALL
UNION ALL
SELECT 'hour', date_trunc('hour', event_timestamp), count(*) FROM track_points GROUP BY ALL
