-- Every access-log line as an address and a URL, with the end of its five-second tick.
-- uses: access_log_table
SELECT seq, ts, url,
       CASE WHEN is_valid THEN ip ELSE 'InvalidLogFound' END AS ip,
       time_bucket(INTERVAL 5 SECOND, ts) + INTERVAL 5 SECOND AS tick
FROM access_log_table
