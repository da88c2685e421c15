-- The ten commonest words of each sliding window with their share.
-- uses: word_count_sliding_stream
SELECT window_end,
       (row_number() OVER (PARTITION BY window_end ORDER BY n DESC, word))::INT AS rank,
       word, n, n / sum(n) OVER (PARTITION BY window_end) AS share
FROM word_count_sliding_stream
QUALIFY rank <= 10
