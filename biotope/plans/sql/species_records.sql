SELECT p.record_id, c.cell,
       CASE WHEN regexp_full_match(split_part(p.event_date, '-', 1), '[0-9]+')
            THEN TRY_CAST(split_part(p.event_date, '-', 1) AS INTEGER) END AS year,
       p.url, (SELECT count(*) FROM pts WHERE species = (SELECT species FROM target)) AS total
FROM pts p LEFT JOIN (SELECT record_id, cell FROM pcells WHERE grid_id = 1) c USING (record_id)
WHERE p.species = (SELECT species FROM target)
