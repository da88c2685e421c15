-- The ten best-selling products over five minutes, every ten seconds.
-- uses: shop_events
WITH counts AS (
    SELECT time_bucket(INTERVAL 10 SECOND, ts) + to_seconds(ahead) AS window_end, product,
           count(*) FILTER (action = 'sale') AS sales,
           count(*) FILTER (action = 'add_to_cart') AS add_to_carts,
           count(*) FILTER (action = 'page_view') AS page_views
    FROM (SELECT *, unnest(generate_series(10, 300, 10)) AS ahead FROM shop_events)
    WHERE product <> ''
    GROUP BY ALL
)
SELECT window_end,
       (row_number() OVER (PARTITION BY window_end ORDER BY sales DESC, product))::INT AS rank,
       product, sales, add_to_carts, page_views
FROM counts
WHERE sales > 0
QUALIFY rank <= 10
