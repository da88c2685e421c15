-- The twenty busiest live addresses at every tick.
-- uses: session_hits
WITH live AS (
    SELECT ip, session,
           unnest(generate_series(min(tick), max(tick) + INTERVAL 1800 SECOND, INTERVAL 5 SECOND))
               AS tick
    FROM session_hits
    GROUP BY ip, session
),
standings AS (
    SELECT tick, ip, sum(sum(n)) OVER (PARTITION BY ip, session ORDER BY tick) AS visits
    FROM (SELECT *, 0 AS n FROM live UNION ALL SELECT ip, session, tick, 1 FROM session_hits)
    GROUP BY ip, session, tick
)
SELECT tick AS report_ts,
       (row_number() OVER (PARTITION BY tick ORDER BY visits DESC, ip NULLS LAST))::INT AS rank,
       ip, visits::BIGINT AS visits
FROM standings
WHERE tick <= (SELECT max(tick) FROM hits)
QUALIFY rank <= 20
