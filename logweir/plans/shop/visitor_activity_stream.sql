-- Each visitor's action counts over five minutes, every ten seconds.
-- uses: shop_events
SELECT time_bucket(INTERVAL 10 SECOND, ts) + to_seconds(ahead) AS window_end, visitor,
       count(*) FILTER (action = 'sale') AS sales,
       count(*) FILTER (action = 'add_to_cart') AS add_to_carts,
       count(*) FILTER (action = 'page_view') AS page_views, count(*) AS events
FROM (SELECT ts, visitor, action, unnest(generate_series(10, 300, 10)) AS ahead FROM shop_events)
GROUP BY ALL
