-- Each word's occurrences in the whole feed.
-- uses: words
SELECT word, count(*) AS total
FROM words
GROUP BY word
