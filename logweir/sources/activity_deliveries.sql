-- Every delivery of the shop topic with its fields.
SELECT partition_no, msg_offset, ts, msg_value, string_split(rtrim(msg_value, ','), ',') AS fields
FROM activity_messages
