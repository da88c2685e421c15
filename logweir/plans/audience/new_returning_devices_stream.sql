-- New, returning and all devices so far, per minute.
-- uses: views
WITH presence AS (
    SELECT DISTINCT device, date_trunc('minute', ts) + INTERVAL 1 MINUTE AS window_end FROM views
)
SELECT window_end, count(*) FILTER (is_new) AS new_devices,
       count(*) FILTER (NOT is_new) AS returning_devices,
       (sum(count(*) FILTER (is_new)) OVER (ORDER BY window_end))::BIGINT AS total_devices
FROM (SELECT *, window_end = min(window_end) OVER (PARTITION BY device) AS is_new FROM presence)
GROUP BY window_end
