-- Each visitor's lifetime action counts.
-- uses: shop_events
SELECT visitor, count(*) FILTER (action = 'sale') AS sales,
       count(*) FILTER (action = 'add_to_cart') AS add_to_carts,
       count(*) FILTER (action = 'page_view') AS page_views, count(*) AS events,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM shop_events
GROUP BY visitor
