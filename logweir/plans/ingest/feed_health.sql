-- Received and rejected rows per feed and minute, silent minutes included.
-- uses: access_log_table, view_deliveries, activity_deliveries
WITH verdicts AS (
    SELECT 'text_lines' AS feed, ts, line IS NOT NULL AS accepted FROM text_lines
    UNION ALL SELECT 'access_lines', ts, is_valid FROM access_log_table
    UNION ALL SELECT 'page_view_messages', ts, len(fields) >= 4 FROM view_deliveries
    UNION ALL SELECT 'activity_messages', ts, len(fields) = 6 FROM activity_deliveries
),
minutes AS (
    SELECT unnest(generate_series(date_trunc('minute', min(ts)), max(ts), INTERVAL 1 MINUTE))
        AS start
    FROM verdicts
),
grid AS (
    SELECT start,
           unnest(['text_lines', 'access_lines', 'page_view_messages', 'activity_messages']) AS feed
    FROM minutes
)
SELECT grid.feed, start + INTERVAL 1 MINUTE AS window_end, count(ts) AS received,
       count(ts) FILTER (accepted IS NOT TRUE) AS rejected,
       rejected / nullif(received, 0) AS rejected_share
FROM grid LEFT JOIN verdicts ON grid.feed = verdicts.feed AND start = date_trunc('minute', ts)
GROUP BY grid.feed, start
