-- One row per word of the text feed.
SELECT ts, unnest(string_split(rtrim(line, ' '), ' ')) AS word
FROM text_lines
WHERE line = '' OR rtrim(line, ' ') <> ''
