-- Each sale with the referred page views of its visitor in the half hour before.
-- uses: activity_table_stream
WITH sales AS (SELECT * FROM activity_table_stream WHERE action = 'sale'),
touches AS (SELECT * FROM activity_table_stream WHERE action = 'page_view' AND referrer <> '')
SELECT s.partition_no, s.msg_offset, s.ts AS sale_ts, s.visitor, s.product, count(t.ts) AS touches,
       first(t.referrer ORDER BY t.ts, t.partition_no, t.msg_offset) AS first_referrer,
       last(t.referrer ORDER BY t.ts, t.partition_no, t.msg_offset) AS last_referrer
FROM sales s LEFT JOIN touches t
    ON t.visitor = s.visitor AND t.ts >= s.ts - INTERVAL 1800 SECOND AND t.ts < s.ts
GROUP BY ALL
