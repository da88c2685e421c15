-- One row per session of an address.
-- uses: session_hits
SELECT ip, min(ts) AS session_start, max(ts) AS session_end, count(*) AS visits,
       array_to_string(list(url ORDER BY ts, seq)[:20], ' ') AS clickstream
FROM session_hits
GROUP BY ip, session
