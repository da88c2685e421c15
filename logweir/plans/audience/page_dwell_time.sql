-- Mean and median seconds until a device's next view, per page.
-- uses: page_view_table
WITH stays AS (
    SELECT page, (epoch_us(lead(ts) OVER in_order) - epoch_us(ts)) / 1e6 AS stay
    FROM page_view_table
    WINDOW in_order AS (PARTITION BY device ORDER BY ts, partition_no, msg_offset)
)
SELECT page, count(*) AS views, count(*) FILTER (stay <= 1800) AS timed_views,
       avg(stay) FILTER (stay <= 1800) AS mean_dwell_s,
       median(stay) FILTER (stay <= 1800) AS median_dwell_s
FROM stays
GROUP BY page
