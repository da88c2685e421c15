-- Every hit with the number of its address's session.
-- uses: hits
SELECT *, count(*) FILTER (pause > INTERVAL 1800 SECOND) OVER (PARTITION BY ip ORDER BY ts, seq)
              AS session
FROM (SELECT *, tick - lag(tick) OVER (PARTITION BY ip ORDER BY ts, seq) AS pause FROM hits)
