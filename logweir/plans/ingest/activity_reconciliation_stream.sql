-- Per visitor, the records sent and those that survive the way, having no comma in any field.
SELECT coalesce(visitor, '') AS visitor, count(*) AS sent_events,
       count(*) FILTER (arrives) AS received_events, count(*) FILTER (NOT arrives) AS lost_events,
       count(*) FILTER (action = 'sale') AS sent_sales,
       count(*) FILTER (arrives AND action = 'sale') AS received_sales
FROM (
    SELECT *, NOT contains(concat(referrer, action, visitor, page, product), ',') AS arrives
    FROM activity_records
)
GROUP BY 1
