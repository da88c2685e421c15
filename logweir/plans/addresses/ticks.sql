-- Every five-second tick from the first hit to the last.
-- uses: hits
SELECT unnest(generate_series(min(tick), max(tick), INTERVAL 5 SECOND)) AS tick FROM hits
