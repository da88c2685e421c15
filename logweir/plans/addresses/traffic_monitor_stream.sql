-- The twenty busiest addresses that are live at the last tick.
-- uses: ip_state_upsert_stream
SELECT max(last_tick) OVER () AS report_ts,
       (row_number() OVER (ORDER BY visits DESC, ip NULLS LAST))::INT AS rank,
       ip, visits, clickstream
FROM ip_state_upsert_stream
QUALIFY rank <= 20
