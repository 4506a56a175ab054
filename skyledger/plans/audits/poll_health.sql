SELECT
    CAST(make_timestamp(epoch_us(polled_at)) AS DATE) AS poll_date,
    count(*) AS polls,
    count(*) FILTER (http_status IS NULL OR http_status >= 400) AS failed_polls,
    count(*) FILTER (http_status < 400 AND doc IS NULL) AS unreadable_polls,
    count(*) FILTER (doc IS NOT NULL AND len(vectors) = 0) AS empty_polls,
    count(*) FILTER (len(vectors) > 0) AS good_polls,
    count(*) FILTER (len(vectors) > 0 AND (doc ->> 'time') IS NULL) AS timeless_polls,
    sum(len(vectors))::BIGINT AS state_vectors,
    sum(len([state FOR state IN vectors IF coalesce(json_array_length(state), 0) < 15]))::BIGINT AS unusable_vectors
FROM answered_polls
GROUP BY ALL
