-- Sessions, entries, exits and bounces per URL.
-- uses: session_clicks
SELECT url, count(DISTINCT (ip, session)) AS sessions, count(*) FILTER (step = 1) AS entries,
       count(*) FILTER (step = steps) AS exits, count(*) FILTER (steps = 1) AS bounces,
       bounces / nullif(entries, 0) AS bounce_rate
FROM session_clicks
GROUP BY url
