SELECT n.species, l.class_name AS group_name, z.c AS cells,
       CAST(json_object('kingdom', l.kingdom, 'phylum', l.phylum, 'class_name', l.class_name,
                        'order_name', l.order_name, 'family', l.family, 'genus', l.genus) AS VARCHAR) AS lineage
FROM (
  SELECT source AS species FROM (
    SELECT s.species AS source, t.species AS target, count(*) AS nij, zs.c AS ni, zt.c AS nj, nc.n,
           1.0 / nc.n AS a, (zs.c + 1.0 / nc.n) / (nc.n + 2.0 / nc.n) AS p
    FROM spc s JOIN spc t ON s.grid_id = 1 AND t.grid_id = 1 AND s.cell = t.cell AND s.species <> t.species
    JOIN (SELECT species, count(*) AS c FROM spc WHERE grid_id = 1 GROUP BY species) zs ON zs.species = s.species
    JOIN (SELECT species, count(*) AS c FROM spc WHERE grid_id = 1 GROUP BY species) zt ON zt.species = t.species
    CROSS JOIN (SELECT n FROM ncells WHERE grid_id = 1) nc
    WHERE s.species IN (SELECT species FROM complete) AND t.species IN (SELECT species FROM complete)
      AND zs.c >= 20 AND zt.c >= 20
    GROUP BY ALL)
  WHERE abs(round(CAST(nj * ((nij + a / 2) / (nj + a) - p) / sqrt(nj * p * (1 - p)) AS DECIMAL(38, 12)), 2)) >= 2
  GROUP BY source) n
JOIN (SELECT species, count(*) AS c FROM spc WHERE grid_id = 1 GROUP BY species) z USING (species)
JOIN (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY species ORDER BY records DESC, kingdom, phylum, class_name, order_name, family, genus) AS rk
    FROM catalog
    WHERE kingdom <> '' AND phylum <> '' AND class_name <> '' AND order_name <> '' AND family <> '' AND genus <> '' AND species <> '')
  WHERE rk = 1) l USING (species)
