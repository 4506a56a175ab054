SELECT
    partition_id,
    count(*) AS deliveries,
    count(DISTINCT message_offset) AS messages,
    count(*) - count(DISTINCT message_offset) AS redeliveries,
    min(message_offset) AS first_offset,
    max(message_offset) AS last_offset,
    count(*) FILTER (skipped > 0) AS gaps,
    sum(skipped)::BIGINT AS missing_messages,
    max(skipped) AS longest_gap
FROM (
    SELECT *, greatest(0, message_offset - lag(message_offset) OVER in_order - 1) AS skipped
    FROM topic_messages
    WINDOW in_order AS (PARTITION BY partition_id ORDER BY message_offset)
)
GROUP BY ALL
