-- Every row of the four feeds, unchanged.
SELECT 'text_lines' AS feed, NULL::BIGINT AS partition_no, seq AS row_no, ts, line AS raw
FROM text_lines
UNION ALL
SELECT 'access_lines', NULL, seq, ts, line FROM access_lines
UNION ALL
SELECT 'page_view_messages', partition_no, msg_offset, ts, msg_value FROM page_view_messages
UNION ALL
SELECT 'activity_messages', partition_no, msg_offset, ts, msg_value FROM activity_messages
