-- Per URL, the live sessions whose first twenty clicks hold it, and those that start with it.
-- uses: session_hits
WITH live AS (
    SELECT ip, count(*) AS visits, list(url ORDER BY ts, seq)[:20] AS urls
    FROM session_hits
    GROUP BY ip, session
    HAVING max(tick) >= (SELECT max(tick) FROM hits) - INTERVAL 1800 SECOND
)
SELECT (SELECT max(tick) FROM hits) AS report_ts, url, count(*) AS addresses,
       count(*) FILTER (url = entry) AS entries,
       coalesce(sum(visits) FILTER (url = entry), 0)::BIGINT AS entry_visits
FROM (SELECT visits, urls[1] AS entry, unnest(list_distinct(urls)) AS url FROM live)
GROUP BY url
