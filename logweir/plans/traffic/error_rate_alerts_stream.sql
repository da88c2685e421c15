-- The URLs with at least three server errors, and a fifth of requests, in five minutes.
-- uses: access_log_table
SELECT date_trunc('minute', ts) + to_minutes(ahead) AS window_end, url, count(*) AS requests,
       count(*) FILTER (status // 100 = 5) AS errors, errors / requests AS error_rate
FROM (SELECT *, unnest(generate_series(1, 5)) AS ahead FROM access_log_table WHERE is_valid)
GROUP BY window_end, url
HAVING errors >= 3 AND errors * 5 >= requests
