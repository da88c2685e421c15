-- Requests, bytes and unique addresses by day, hour and status, with subtotals.
-- uses: access_log_table
SELECT ['status', 'hour', 'day', 'all'][1 + bit_count(grouping(day_start, hour_start, status))]
           AS grain,
       day_start, hour_start, status, count(*) AS requests,
       coalesce(sum(bytes), 0)::BIGINT AS bytes, count(DISTINCT ip) AS unique_ips
FROM (
    SELECT *, ts::DATE::TIMESTAMP AS day_start, date_trunc('hour', ts) AS hour_start
    FROM access_log_table
    WHERE is_valid
)
GROUP BY ROLLUP (day_start, hour_start, status)
HAVING count(*) > 0
