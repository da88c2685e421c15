-- The pairs of products with at least two common buyers.
-- uses: shop_events
WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS buyers
    FROM (SELECT DISTINCT visitor, product FROM shop_events WHERE action = 'sale' AND product <> '')
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS buyers_both,
       a.buyers AS buyers_a, b.buyers AS buyers_b,
       count(*) * (SELECT count(DISTINCT visitor) FROM baskets) / (a.buyers * b.buyers) AS lift
FROM baskets a JOIN baskets b ON a.visitor = b.visitor AND a.product < b.product
GROUP BY a.product, b.product, a.buyers, b.buyers
HAVING count(*) >= 2
