-- Five-second word counts with the running number of batches that held the word.
-- uses: word_totals_stream
SELECT window_end, word, n,
       row_number() OVER (PARTITION BY word ORDER BY window_end) AS batches_seen
FROM word_totals_stream
