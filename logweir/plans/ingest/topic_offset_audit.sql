-- Redelivered and missing offsets per topic partition.
WITH offsets AS (
    SELECT feed, partition_no, msg_offset, count(*) AS deliveries,
           msg_offset - 1 - lag(msg_offset)
               OVER (PARTITION BY feed, partition_no ORDER BY msg_offset) AS skipped
    FROM (
        SELECT 'page_view_messages' AS feed, partition_no, msg_offset FROM page_view_messages
        UNION ALL SELECT 'activity_messages', partition_no, msg_offset FROM activity_messages
    )
    GROUP BY feed, partition_no, msg_offset
)
SELECT feed, partition_no, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) AS messages, sum(deliveries - 1)::BIGINT AS redeliveries,
       count(*) FILTER (skipped > 0) AS gaps, coalesce(sum(skipped), 0)::BIGINT AS missing,
       coalesce(max(skipped), 0) AS longest_gap
FROM offsets
GROUP BY ALL
