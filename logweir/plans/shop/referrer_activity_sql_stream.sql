-- Visitors, buyers and events per referrer and ten seconds.
-- uses: shop_events
SELECT time_bucket(INTERVAL 10 SECOND, ts) + INTERVAL 10 SECOND AS window_end, referrer,
       count(DISTINCT visitor) AS visitors,
       count(DISTINCT visitor) FILTER (action = 'sale') AS buyers, count(*) AS events
FROM shop_events
GROUP BY ALL
