-- The runs of URLs in at least three clickstreams and 0.5% of all sessions.
-- uses: session_clicks
WITH clickstreams AS (
    SELECT ip, session, list(url ORDER BY step) AS urls
    FROM session_clicks
    WHERE step <= 20
    GROUP BY ip, session
),
starts AS (SELECT *, unnest(range(1, len(urls))) AS first_step FROM clickstreams),
spans AS (SELECT *, unnest(generate_series(first_step + 1, len(urls))) AS last_step FROM starts)
SELECT array_to_string(urls[first_step:last_step], ' ') AS path,
       (last_step - first_step + 1)::INT AS path_length, count(DISTINCT (ip, session)) AS sessions
FROM spans
GROUP BY ALL
HAVING sessions >= 3 AND sessions * 200 >= (SELECT count(*) FROM clickstreams)
