SELECT 'species' AS kind, p.species AS item, count(DISTINCT p.cell) AS nj
FROM pcells p JOIN bocc o USING (record_id)
WHERE p.grid_id = 1 AND o.fossil = 'NO' AND p.species IN (SELECT species FROM complete)
  AND p.species <> (SELECT species FROM target)
GROUP BY p.species
UNION ALL
SELECT 'bin', CAST(b.bin_id AS VARCHAR), count(DISTINCT c.cell)
FROM raster_bins b LEFT JOIN bcells c ON c.bin_id = b.bin_id AND c.grid_id = 1
GROUP BY b.bin_id
