-- Each shop message once, with the number of its visitor's visit and its position in that visit.
-- uses: activity_table_stream
WITH paused AS (
    SELECT *, row_number() OVER in_order AS place, ts - lag(ts) OVER in_order AS pause
    FROM activity_table_stream
    WINDOW in_order AS (PARTITION BY visitor ORDER BY ts, partition_no, msg_offset)
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 1800 SECOND)
                  OVER (PARTITION BY visitor ORDER BY place) AS visit
    FROM paused
)
SELECT *, row_number() OVER (PARTITION BY visitor, visit ORDER BY place) AS step FROM numbered
