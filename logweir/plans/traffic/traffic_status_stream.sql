-- Hits, errors, bytes and unique addresses per minute.
-- uses: access_log_table
SELECT date_trunc('minute', ts) + INTERVAL 1 MINUTE AS window_end, count(*) AS hits,
       count(*) FILTER (NOT is_valid) AS invalid_hits,
       count(*) FILTER (status // 100 = 4) AS client_errors,
       count(*) FILTER (status // 100 = 5) AS server_errors,
       coalesce(sum(bytes), 0)::BIGINT AS bytes, count(DISTINCT ip) AS unique_ips
FROM access_log_table
GROUP BY ALL
