-- Each half hour's new devices, and how many are back in each later half hour.
-- uses: views
WITH presence AS (
    SELECT *, min(period) OVER (PARTITION BY device) AS cohort_start
    FROM (SELECT DISTINCT device, time_bucket(INTERVAL 30 MINUTE, ts) AS period FROM views)
),
grid AS (
    SELECT cohort_start, count(DISTINCT device) AS cohort_devices,
           unnest(generate_series(
               cohort_start, (SELECT max(period) FROM presence), INTERVAL 30 MINUTE)) AS period
    FROM presence
    GROUP BY cohort_start
)
SELECT cohort_start, (date_diff('minute', cohort_start, period) // 30)::INT AS periods_later,
       cohort_devices, count(device) AS active_devices, count(device) / cohort_devices AS retention
FROM grid LEFT JOIN presence USING (cohort_start, period)
GROUP BY cohort_start, period, cohort_devices
