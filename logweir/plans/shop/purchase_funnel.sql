-- Per product, the visitors who viewed it, then added it to the cart, then bought it.
-- uses: shop_events
WITH viewed AS (
    SELECT visitor, product, min(ts) AS viewed_at
    FROM shop_events
    WHERE action = 'page_view' AND product <> ''
    GROUP BY ALL
),
carted AS (
    SELECT visitor, product, min(ts) AS carted_at
    FROM viewed JOIN shop_events USING (visitor, product)
    WHERE action = 'add_to_cart' AND ts > viewed_at
    GROUP BY ALL
),
bought AS (
    SELECT visitor, product, min(ts) AS bought_at
    FROM carted JOIN shop_events USING (visitor, product)
    WHERE action = 'sale' AND ts > carted_at
    GROUP BY ALL
)
SELECT product, count(*) AS viewed, count(carted_at) AS carted, count(bought_at) AS bought,
       count(bought_at) / count(*) AS conversion
FROM viewed LEFT JOIN carted USING (visitor, product) LEFT JOIN bought USING (visitor, product)
GROUP BY product
