-- Moves and sessions per ordered pair of URLs.
-- uses: session_clicks
SELECT from_url, url AS to_url, count(*) AS moves, count(DISTINCT (ip, session)) AS sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_url) AS share
FROM session_clicks
WHERE from_url IS NOT NULL
GROUP BY from_url, url
