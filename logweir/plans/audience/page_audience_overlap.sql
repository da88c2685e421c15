-- For each page, the five with the most similar set of devices.
-- uses: views
WITH audiences AS (
    SELECT page, device, count(*) OVER (PARTITION BY page) AS devices
    FROM (SELECT DISTINCT page, device FROM views)
),
pairs AS (
    SELECT own.page, other.page AS other_page, count(*) AS shared_devices,
           count(*) / (own.devices + other.devices - count(*)) AS similarity
    FROM audiences own JOIN audiences other ON own.device = other.device AND own.page <> other.page
    GROUP BY own.page, other.page, own.devices, other.devices
    HAVING count(*) >= 2
)
SELECT page,
       (row_number() OVER (PARTITION BY page ORDER BY similarity DESC, other_page))::INT AS rank,
       other_page, shared_devices, similarity
FROM pairs
QUALIFY rank <= 5
