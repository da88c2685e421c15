-- Views and unique devices per page in the last ten seconds of every thirty.
-- uses: page_visitors_stream
SELECT * FROM page_visitors_stream WHERE second(window_end) IN (0, 30)
