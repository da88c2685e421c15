-- A backfill gives the rows of the live report.
-- uses: visitor_activity_stream
SELECT * FROM visitor_activity_stream
