-- All URLs ranked in each ten-minute window, every ten seconds.
-- uses: hits
SELECT window_end,
       (row_number() OVER (PARTITION BY window_end ORDER BY visits DESC, url))::INT AS rank,
       url, visits
FROM (
    SELECT time_bucket(INTERVAL 10 SECOND, ts) + to_seconds(ahead) AS window_end, url,
           count(*) AS visits
    FROM (SELECT ts, url, unnest(generate_series(10, 600, 10)) AS ahead FROM hits)
    GROUP BY ALL
)
