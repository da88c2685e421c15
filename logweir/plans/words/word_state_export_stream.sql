-- Each word and its number of five-second batches as a line, dated by the last batch.
-- uses: words
SELECT (SELECT time_bucket(INTERVAL 5 SECOND, max(ts)) + INTERVAL 5 SECOND FROM text_lines)
           AS snapshot_ts,
       word || ' ' || count(DISTINCT time_bucket(INTERVAL 5 SECOND, ts)) AS line
FROM words
GROUP BY word
