-- The state of every word at each half hour.
-- uses: words
WITH snapshots AS (
    SELECT unnest(generate_series(
        time_bucket(INTERVAL 30 MINUTE, min(ts)) + INTERVAL 30 MINUTE,
        time_bucket(INTERVAL 30 MINUTE, max(ts)) + INTERVAL 30 MINUTE,
        INTERVAL 30 MINUTE)) AS snapshot_ts
    FROM text_lines
)
SELECT snapshot_ts, word, count(*) AS total,
       count(DISTINCT time_bucket(INTERVAL 5 SECOND, ts)) AS batches_seen
FROM snapshots JOIN words ON ts < snapshot_ts
GROUP BY ALL
