-- Each unusable line or message once, with the reason.
-- uses: access_log_table, view_deliveries, activity_deliveries
SELECT 'access_lines' AS feed, NULL::BIGINT AS partition_no, seq AS row_no, ts,
       CASE WHEN line IS NULL THEN 'null_value'
            WHEN is_valid THEN 'bad_request' ELSE 'bad_line' END AS reason,
       line AS raw
FROM access_log_table JOIN access_lines USING (seq, ts)
WHERE NOT is_valid OR len(string_split(rtrim(request, ' '), ' ')) <> 3
UNION
SELECT 'page_view_messages', partition_no, msg_offset, ts,
       CASE WHEN msg_value IS NULL THEN 'null_value' ELSE 'too_few_fields' END, msg_value
FROM view_deliveries
WHERE msg_value IS NULL OR len(fields) < 4
UNION
SELECT 'activity_messages', partition_no, msg_offset, ts,
       CASE WHEN msg_value IS NULL THEN 'null_value'
            WHEN len(fields) < 6 THEN 'too_few_fields' ELSE 'too_many_fields' END,
       msg_value
FROM activity_deliveries
WHERE msg_value IS NULL OR len(fields) <> 6
