-- Starting, expiring and live sessions at every tick.
-- uses: session_hits, ticks
WITH sessions AS (
    SELECT min(tick) AS start, max(tick) + INTERVAL 1805 SECOND AS expiry
    FROM session_hits
    GROUP BY ip, session
)
SELECT tick, count(*) FILTER (start = tick) AS started, count(*) FILTER (expiry = tick) AS expired,
       count(*) FILTER (expiry > tick) AS live
FROM ticks LEFT JOIN sessions ON tick BETWEEN start AND expiry
GROUP BY tick
