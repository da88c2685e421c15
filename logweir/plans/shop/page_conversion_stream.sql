-- Views, unique devices, cart adds and sales per page and minute.
-- uses: page_view_table, activity_table_stream
WITH audience AS (
    SELECT date_trunc('minute', ts) + INTERVAL 1 MINUTE AS window_end, page,
           count(*) AS viewed, count(DISTINCT device) AS devices
    FROM page_view_table
    GROUP BY ALL
),
purchases AS (
    SELECT date_trunc('minute', ts) + INTERVAL 1 MINUTE AS window_end, page,
           count(*) FILTER (action = 'add_to_cart') AS carted,
           count(*) FILTER (action = 'sale') AS sold
    FROM activity_table_stream
    WHERE action IN ('add_to_cart', 'sale')
    GROUP BY ALL
)
SELECT window_end, page, coalesce(viewed, 0) AS views, coalesce(devices, 0) AS unique_devices,
       coalesce(carted, 0) AS add_to_carts, coalesce(sold, 0) AS sales,
       coalesce(carted, 0) / viewed AS cart_rate
FROM audience FULL JOIN purchases USING (window_end, page)
