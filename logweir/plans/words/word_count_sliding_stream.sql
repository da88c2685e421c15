-- Word counts over twenty seconds, every five.
-- uses: words
SELECT time_bucket(INTERVAL 5 SECOND, ts) + to_seconds(ahead) AS window_end, word, count(*) AS n
FROM (SELECT *, unnest(generate_series(5, 20, 5)) AS ahead FROM words)
GROUP BY ALL
