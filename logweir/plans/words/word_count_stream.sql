-- Word counts per second.
-- uses: words
SELECT date_trunc('second', ts) + INTERVAL 1 SECOND AS window_end, word, count(*) AS n
FROM words
GROUP BY ALL
