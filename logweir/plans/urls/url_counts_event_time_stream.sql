-- Visits per logged minute, over the lines logged within two minutes of their arrival.
-- uses: access_log_table
SELECT date_trunc('minute', log_ts) + INTERVAL 1 MINUTE AS window_end, url, count(*) AS visits
FROM access_log_table
WHERE ts BETWEEN log_ts - INTERVAL 120 SECOND AND log_ts + INTERVAL 120 SECOND
GROUP BY ALL
