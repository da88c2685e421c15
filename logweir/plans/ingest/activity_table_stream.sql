-- Each accepted shop message once.
-- uses: shop_events
SELECT DISTINCT * FROM shop_events
