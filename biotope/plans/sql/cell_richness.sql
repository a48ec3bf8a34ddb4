SELECT p.cell, count(DISTINCT p.species) AS richness
FROM pcells p JOIN bocc o USING (record_id)
WHERE p.grid_id = 1 AND o.kingdom = 'Plantae'
GROUP BY p.cell
