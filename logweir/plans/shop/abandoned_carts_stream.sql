-- The cart adds past their thirty-minute deadline without a matching sale.
-- uses: activity_table_stream
SELECT partition_no, msg_offset, visitor, product, ts AS cart_ts
FROM activity_table_stream cart
WHERE action = 'add_to_cart' AND product <> ''
    AND ts + INTERVAL 1800 SECOND < (SELECT max(ts) FROM shop_events)
    AND NOT EXISTS (
        SELECT 1
        FROM shop_events sale
        WHERE sale.action = 'sale' AND sale.visitor = cart.visitor AND sale.product = cart.product
            AND sale.ts BETWEEN cart.ts AND cart.ts + INTERVAL 1800 SECOND
    )
