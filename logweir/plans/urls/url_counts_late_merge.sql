-- Visits per logged minute over all lines, and the number of hours in which they arrived.
-- uses: access_log_table
SELECT date_trunc('minute', log_ts) + INTERVAL 1 MINUTE AS window_end, url, count(*) AS visits,
       count(DISTINCT date_trunc('hour', ts)) AS loads
FROM access_log_table
WHERE log_ts IS NOT NULL
GROUP BY ALL
