SELECT grid_id, species, count(*) AS n FROM spc GROUP BY grid_id, species
