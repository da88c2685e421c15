-- Views and unique devices per page and ten seconds.
-- uses: views
SELECT time_bucket(INTERVAL 10 SECOND, ts) + INTERVAL 10 SECOND AS window_end, page,
       count(*) AS views, count(DISTINCT device) AS unique_devices
FROM views
GROUP BY ALL
