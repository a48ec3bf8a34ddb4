SELECT record_id FROM bocc WHERE fossil = 'NO'
