-- One summary per shop visit.
-- uses: visit_events
SELECT visitor, min(ts) AS session_start, max(ts) AS session_end,
       arg_min(referrer, step) AS referrer, arg_min(page, step) AS landing_page,
       count(*) FILTER (action = 'sale') AS sales,
       count(*) FILTER (action = 'add_to_cart') AS add_to_carts,
       count(*) FILTER (action = 'page_view') AS page_views, count(*) AS events
FROM visit_events
GROUP BY visitor, visit
