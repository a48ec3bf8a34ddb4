SELECT species, list_sort(list(cell)) AS cells, CAST(count(*) AS INTEGER) AS n
FROM spc WHERE grid_id = 1 GROUP BY species
