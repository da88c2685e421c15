-- Every access-log line with its typed fields.
-- uses: parse_attempts
SELECT * EXCLUDE (attempt) FROM parse_attempts WHERE attempt = 0
