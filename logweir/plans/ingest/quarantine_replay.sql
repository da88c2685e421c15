-- Every access-log line, typed by the first attempt that makes it valid.
-- uses: parse_attempts
SELECT seq, ts,
       CASE WHEN NOT is_valid THEN 'rejected' WHEN attempt = 0 THEN 'valid' ELSE 'repaired' END
           AS outcome,
       * EXCLUDE (seq, ts, attempt, is_valid)
FROM parse_attempts
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY is_valid DESC, attempt) = 1
