-- The ten most requested URLs of each sliding window.
-- uses: url_counts_ranked
SELECT * FROM url_counts_ranked WHERE rank <= 10
