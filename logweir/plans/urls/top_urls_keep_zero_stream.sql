-- The top ten of each sliding window among all URLs seen before its end.
-- uses: url_counts_ranked
WITH first_seen AS (
    SELECT url, min(window_end) AS since, max(max(window_end)) OVER () AS last_window
    FROM url_counts_ranked
    GROUP BY url
),
candidates AS (
    SELECT url, unnest(generate_series(since, last_window, INTERVAL 10 SECOND)) AS window_end
    FROM first_seen
),
counted AS (
    SELECT window_end, url, coalesce(visits, 0) AS visits
    FROM candidates LEFT JOIN url_counts_ranked USING (window_end, url)
)
SELECT window_end,
       (row_number() OVER (PARTITION BY window_end ORDER BY visits DESC, url))::INT AS rank,
       url, visits
FROM counted
QUALIFY rank <= 10
