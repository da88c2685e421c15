-- Each session's state after every tick with hits, and at its expiry.
-- uses: session_hits
WITH sessions AS (
    SELECT ip, session, max(tick) + INTERVAL 1805 SECOND AS expiry, count(*) AS all_visits,
           list(url ORDER BY ts, seq)[:20] AS urls
    FROM session_hits
    GROUP BY ip, session
),
updates AS (
    SELECT ip, session, tick,
           (sum(count(*)) OVER (PARTITION BY ip, session ORDER BY tick))::BIGINT AS visits
    FROM session_hits
    GROUP BY ip, session, tick
)
SELECT tick, updates.ip, false AS expired, visits,
       array_to_string(urls[:visits], ' ') AS clickstream
FROM updates JOIN sessions
    ON updates.ip IS NOT DISTINCT FROM sessions.ip AND updates.session = sessions.session
UNION ALL
SELECT expiry, ip, true, all_visits, array_to_string(urls, ' ')
FROM sessions
WHERE expiry <= (SELECT max(tick) FROM hits)
