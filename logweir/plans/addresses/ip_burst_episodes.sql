-- Each address's merged one-minute windows with thirty or more requests.
-- uses: access_log_table
WITH hot AS (
    SELECT ip, time_bucket(INTERVAL 10 SECOND, ts) + to_seconds(ahead) AS window_end, count(*) AS n
    FROM (SELECT ip, ts, unnest(generate_series(10, 60, 10)) AS ahead FROM access_log_table)
    WHERE ip IS NOT NULL
    GROUP BY ALL
    HAVING n >= 30
),
spaced AS (
    SELECT *, window_end - lag(window_end) OVER (PARTITION BY ip ORDER BY window_end) AS distance
    FROM hot
),
numbered AS (
    SELECT *, count(*) FILTER (distance > INTERVAL 60 SECOND)
                  OVER (PARTITION BY ip ORDER BY window_end) AS episode
    FROM spaced
),
episodes AS (
    SELECT ip, min(window_end) - INTERVAL 60 SECOND AS episode_start,
           max(window_end) AS episode_end, max(n) AS peak_hits
    FROM numbered
    GROUP BY ip, episode
)
SELECT ip, episode_start, episode_end, count(*) AS hits, peak_hits
FROM episodes JOIN access_log_table USING (ip)
WHERE ts >= episode_start AND ts < episode_end
GROUP BY ALL
