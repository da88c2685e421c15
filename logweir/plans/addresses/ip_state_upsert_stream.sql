-- The sessions that are live at the last tick.
-- uses: ip_sessions
SELECT ip, session_start,
       time_bucket(INTERVAL 5 SECOND, session_end) + INTERVAL 5 SECOND AS last_tick,
       visits, clickstream
FROM ip_sessions
WHERE last_tick >= (SELECT max(tick) FROM hits) - INTERVAL 1800 SECOND
