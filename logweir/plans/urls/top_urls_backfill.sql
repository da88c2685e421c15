-- A backfill gives the rows of the live ranking.
-- uses: top_urls_stream
SELECT * FROM top_urls_stream
