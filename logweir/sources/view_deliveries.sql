-- Every delivery of the page-view topic with its fields.
SELECT partition_no, msg_offset, ts, msg_value,
       string_split(rtrim(msg_value, chr(9)), chr(9)) AS fields
FROM page_view_messages
