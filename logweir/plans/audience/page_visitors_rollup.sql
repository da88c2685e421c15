-- Views and unique devices per page and for the site, hourly and overall.
-- uses: page_view_table
SELECT ['page_hour', 'hour', 'page', 'all'][1 + grouping(hour_start, page)] AS grain,
       hour_start, page, count(*) AS views, count(DISTINCT device) AS unique_devices
FROM (SELECT *, date_trunc('hour', ts) AS hour_start FROM page_view_table)
GROUP BY CUBE (hour_start, page)
HAVING count(*) > 0
