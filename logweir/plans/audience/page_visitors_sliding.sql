-- Views and unique devices per page over five minutes, every ten seconds.
-- uses: views
SELECT time_bucket(INTERVAL 10 SECOND, ts) + to_seconds(ahead) AS window_end, page,
       count(*) AS views, count(DISTINCT device) AS unique_devices
FROM (SELECT *, unnest(generate_series(10, 300, 10)) AS ahead FROM views)
GROUP BY ALL
