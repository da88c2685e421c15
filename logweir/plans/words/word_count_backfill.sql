-- A backfill gives the rows of the live count.
-- uses: word_count_sliding_stream
SELECT * FROM word_count_sliding_stream
