-- The ten URLs with the greatest gain over the ten minutes before.
-- uses: hits
WITH periods AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, ts) + INTERVAL 10 MINUTE AS window_end, url,
           count(*) AS visits
    FROM hits
    GROUP BY ALL
),
gains AS (
    SELECT later.*, coalesce(earlier.visits, 0) AS previous_visits,
           later.visits - previous_visits AS gain
    FROM periods later LEFT JOIN periods earlier
        ON earlier.url = later.url AND earlier.window_end = later.window_end - INTERVAL 10 MINUTE
)
SELECT window_end,
       (row_number() OVER (PARTITION BY window_end ORDER BY gain DESC, url))::INT AS rank,
       url, visits, previous_visits, gain
FROM gains
WHERE gain > 0
QUALIFY rank <= 10
