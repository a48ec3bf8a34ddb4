SELECT record_id, y AS year FROM (
  SELECT record_id, CASE WHEN regexp_full_match(split_part(event_date, '-', 1), '[0-9]+')
                         THEN TRY_CAST(split_part(event_date, '-', 1) AS INTEGER) END AS y
  FROM bocc)
WHERE y BETWEEN 1950 AND 1999
