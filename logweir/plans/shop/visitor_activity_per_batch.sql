-- Each visitor's action counts per ten seconds.
-- uses: shop_events
SELECT time_bucket(INTERVAL 10 SECOND, ts) + INTERVAL 10 SECOND AS window_end, visitor,
       count(*) FILTER (action = 'sale') AS sales,
       count(*) FILTER (action = 'add_to_cart') AS add_to_carts,
       count(*) FILTER (action = 'page_view') AS page_views, count(*) AS events
FROM shop_events
GROUP BY ALL
