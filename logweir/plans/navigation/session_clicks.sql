-- Every click with its session, its position there and the URL before it.
-- uses: hits
WITH paused AS (
    SELECT *, tick - lag(tick) OVER (PARTITION BY ip ORDER BY ts, seq) AS pause
    FROM hits
    WHERE ip IS NOT NULL AND url <> 'InvalidLogFound'
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 1800 SECOND) OVER (PARTITION BY ip ORDER BY ts, seq)
                  AS session
    FROM paused
)
SELECT seq, ts, ip, session, url, lag(url) OVER in_order AS from_url,
       row_number() OVER in_order AS step, count(*) OVER (PARTITION BY ip, session) AS steps
FROM numbered
WINDOW in_order AS (PARTITION BY ip, session ORDER BY ts, seq)
