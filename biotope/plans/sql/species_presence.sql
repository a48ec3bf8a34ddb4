SELECT l.species,
       CAST(json_object('kingdom', l.kingdom, 'phylum', l.phylum, 'class_name', l.class_name,
                        'order_name', l.order_name, 'family', l.family, 'genus', l.genus) AS VARCHAR) AS lineage,
       coalesce(c.cells, []) AS cells, CAST(coalesce(c.n, 0) AS INTEGER) AS n
FROM (
  SELECT species, kingdom, phylum, class_name, order_name, family, genus FROM (
    SELECT species, kingdom, phylum, class_name, order_name, family, genus,
           row_number() OVER (PARTITION BY species ORDER BY count(*) DESC, kingdom, phylum, class_name, order_name, family, genus) AS rk
    FROM pts WHERE kingdom = 'Animalia' AND fossil = 'NO'
    GROUP BY species, kingdom, phylum, class_name, order_name, family, genus)
  WHERE rk = 1) l
LEFT JOIN (
  SELECT p.species, list_sort(list(DISTINCT p.cell)) AS cells, count(DISTINCT p.cell) AS n
  FROM pcells p JOIN pts o USING (record_id)
  WHERE p.grid_id = 1 AND o.kingdom = 'Animalia' AND o.fossil = 'NO'
  GROUP BY p.species) c USING (species)
