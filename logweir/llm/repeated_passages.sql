WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (
    SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
),
windows AS (
    SELECT row_no, place, string_agg(word, ' ') OVER ahead AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
    QUALIFY count(*) OVER ahead = 35
),
repeated AS (
    SELECT row_no, place, passage FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1
),
uncovered AS (
    SELECT row_no, place, word
    FROM placed LEFT JOIN repeated USING (row_no, place)
    QUALIFY count(passage) OVER (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING) = 0
),
kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM uncovered GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (row_no)
