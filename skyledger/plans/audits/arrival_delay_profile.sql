WITH arrivals AS (
    SELECT
        CAST(event_timestamp AS DATE) AS event_date,
        CAST(min(landed_at) AS DATE) AS landed_date,
        epoch(date_trunc('second', min(landed_at)))::BIGINT - event_time AS delay
    FROM timed_reports
    GROUP BY icao24, event_time, event_timestamp
)
SELECT
    event_date,
    count(*) AS observations,
    list_sort(list(delay))[(count(*) * 50 + 99) // 100] AS p50_seconds,
    list_sort(list(delay))[(count(*) * 99 + 99) // 100] AS p99_seconds,
    max(delay) AS max_seconds,
    count(*) FILTER (delay > 3600) AS over_one_hour,
    count(*) FILTER (landed_date > event_date) AS after_day_end
FROM arrivals
GROUP BY event_date
