-- Requests and unique addresses per hour and referring host.
-- uses: access_log_table
SELECT date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       nullif(regexp_extract(
           translate(referer, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '\Ahttps?://([^/:?#]*)', 1), '') AS host,
       count(*) AS requests, count(DISTINCT ip) AS unique_ips,
       count(*) / sum(count(*)) OVER (PARTITION BY window_end) AS share
FROM access_log_table
WHERE is_valid
GROUP BY window_end, host
