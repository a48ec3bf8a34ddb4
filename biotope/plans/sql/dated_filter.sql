SELECT record_id FROM bocc WHERE event_date <> ''
