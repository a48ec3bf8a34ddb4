SELECT c.genus, list_sort(list(DISTINCT s.cell)) AS cells, CAST(count(DISTINCT s.cell) AS INTEGER) AS n
FROM (SELECT species, cell FROM spc WHERE grid_id = 1) s
JOIN (SELECT DISTINCT genus, species FROM catalog WHERE genus <> '') c USING (species)
GROUP BY c.genus
