-- Seconds between logging and arrival, per minute of arrival.
-- uses: access_log_table
WITH minutes AS (
    SELECT date_trunc('minute', ts) + INTERVAL 1 MINUTE AS window_end,
           date_diff('second', log_ts, date_trunc('second', ts)) AS lag_s
    FROM access_log_table
    WHERE log_ts IS NOT NULL
)
SELECT window_end, count(*) AS hits,
       count(*) FILTER (lag_s < 0) AS early_hits, count(*) FILTER (lag_s > 120) AS late_hits,
       list(lag_s ORDER BY lag_s)[(count(*) * 50 + 99) // 100] AS p50_lag_s,
       list(lag_s ORDER BY lag_s)[(count(*) * 95 + 99) // 100] AS p95_lag_s,
       max(lag_s) AS max_lag_s
FROM minutes
GROUP BY window_end
