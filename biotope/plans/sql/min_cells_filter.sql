SELECT species, count(*) AS nj FROM spc
WHERE grid_id = 1 AND species <> (SELECT species FROM target)
GROUP BY species HAVING count(*) >= 5
