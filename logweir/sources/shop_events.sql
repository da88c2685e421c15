-- The accepted shop deliveries, redeliveries included.
-- uses: activity_deliveries
SELECT partition_no, msg_offset, ts,
       fields[1] AS time_text, fields[2] AS referrer, fields[3] AS action,
       fields[4] AS visitor, fields[5] AS page, regexp_replace(fields[6], '\n\z', '') AS product
FROM activity_deliveries
WHERE len(fields) = 6
