-- Each address's visits and first twenty URLs.
-- uses: hits
SELECT ip, count(*) AS visits, array_to_string(list(url ORDER BY ts, seq)[:20], ' ') AS clickstream
FROM hits
GROUP BY ip
