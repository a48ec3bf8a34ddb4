SELECT s.species, list_sort(list(s.cell)) AS cells, CAST(count(*) AS INTEGER) AS nij
FROM spc s JOIN tcells t ON s.cell = t.cell
WHERE s.grid_id = 1 AND s.species <> (SELECT species FROM target)
GROUP BY s.species
