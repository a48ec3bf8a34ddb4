SELECT species, count(*) AS n FROM spc WHERE grid_id = 1 GROUP BY species
