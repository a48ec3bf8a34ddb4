SELECT c.genus, list_sort(flatten(list(s.cells))) AS cells, CAST(sum(len(s.cells)) AS INTEGER) AS total
FROM (SELECT species, list(cell) AS cells FROM spc WHERE grid_id = 1 GROUP BY species) s
JOIN (SELECT DISTINCT genus, species FROM catalog WHERE genus <> '') c USING (species)
GROUP BY c.genus
