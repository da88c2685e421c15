-- Five-second word counts with running totals.
-- uses: words
SELECT *, (sum(n) OVER (PARTITION BY word ORDER BY window_end))::BIGINT AS total
FROM (
    SELECT time_bucket(INTERVAL 5 SECOND, ts) + INTERVAL 5 SECOND AS window_end, word, count(*) AS n
    FROM words
    GROUP BY ALL
)
