-- Each typed shop record as a message.
SELECT record_id,
       concat(strftime(event_ts, '%Y-%m-%d %I:%M:%S.') || millisecond(event_ts) % 1000,
              ',', referrer, ',', action, ',', visitor, ',', page, ',', product, chr(10))
           AS msg_value
FROM activity_records
