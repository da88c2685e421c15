-- Each accepted page-view message once.
-- uses: views
SELECT DISTINCT * FROM views
