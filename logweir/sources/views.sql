-- The accepted page-view deliveries, redeliveries included.
-- uses: view_deliveries
SELECT partition_no, msg_offset, ts, fields[2] AS device, fields[4] AS page
FROM view_deliveries
WHERE len(fields) >= 4
