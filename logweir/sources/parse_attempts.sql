-- The typed fields of every access-log line as it came (attempt 0) and after each step of repair.
-- The character classes spell out Java's \S and dot.
WITH attempts AS (
    SELECT seq, ts, 0 AS attempt, line FROM access_lines
    UNION ALL SELECT seq, ts, 1, rtrim(line, E' \r\n') FROM access_lines
    UNION ALL SELECT seq, ts, 2, rtrim(line, E' \r\n') || ' "-" "-"' FROM access_lines
),
captured AS (
    SELECT seq, ts, attempt, regexp_extract(
        coalesce(line, ''),
        '\A(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})? ([^\s\x0B]+) ([^\s\x0B]+) '
            || '\[([^\n\r\x{85}\x{2028}\x{2029}]+?)\] "([^\n\r\x{85}\x{2028}\x{2029}]*?)" '
            || '(\d{3}) ([^\s\x0B]+) '
            || '"([^\n\r\x{85}\x{2028}\x{2029}]*?)" "([^\n\r\x{85}\x{2028}\x{2029}]*?)"\z',
        ['ip', 'client', 'uid', 'logged', 'request', 'status', 'size', 'referer', 'agent']
    ) AS found
    FROM attempts
),
checked AS (
    SELECT seq, ts, attempt, CASE WHEN found.status <> '' THEN found END AS field,
           string_split(rtrim(found.request, ' '), ' ') AS request_parts
    FROM captured
)
SELECT seq, ts, attempt, field IS NOT NULL AS is_valid,
       nullif(field.ip, '') AS ip, field.client AS client, field.uid AS uid,
       CASE WHEN regexp_full_match(
                field.logged,
                '\d\d/[A-Z][a-z][a-z]/\d{4}:\d\d:\d\d:\d\d [+-]((0\d|1[0-7])[0-5]\d|1800)')
                AND field.logged NOT LIKE '%/0000:%'
            THEN try_strptime(field.logged[:20], '%d/%b/%Y:%H:%M:%S') - to_minutes(
                60 * try_cast(field.logged[22:24] AS INT)
                    + try_cast(field.logged[22] || field.logged[25:26] AS INT))
       END AS log_ts,
       field.request AS request,
       CASE WHEN len(request_parts) = 3 THEN request_parts[2] ELSE 'InvalidLogFound' END AS url,
       try_cast(field.status AS INT) AS status,
       try_cast(regexp_extract(field.size, '\A\d{1,18}\z') AS BIGINT) AS bytes,
       field.referer AS referer, field.agent AS agent
FROM checked
