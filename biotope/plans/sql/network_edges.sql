SELECT source, target, nij, ni, nj,
  round(CAST(nj * ((nij + a / 2) / (nj + a) - p) / sqrt(nj * p * (1 - p)) AS DECIMAL(38, 12)), 2) AS epsilon,
  round(CAST(ln(((nij + a / 2) / (ni + a)) / ((nj - nij + a / 2) / (n - ni + a))) AS DECIMAL(38, 12)), 2) AS score
FROM (
  SELECT s.species AS source, t.species AS target, count(*) AS nij, sz_s.c AS ni, sz_t.c AS nj, nc.n,
         1.0 / nc.n AS a, (sz_s.c + 1.0 / nc.n) / (nc.n + 2.0 / nc.n) AS p
  FROM spc s JOIN spc t ON s.grid_id = 1 AND t.grid_id = 1 AND s.cell = t.cell AND s.species <> t.species
  JOIN (SELECT species, count(*) AS c FROM spc WHERE grid_id = 1 GROUP BY species) sz_s ON sz_s.species = s.species
  JOIN (SELECT species, count(*) AS c FROM spc WHERE grid_id = 1 GROUP BY species) sz_t ON sz_t.species = t.species
  CROSS JOIN (SELECT n FROM ncells WHERE grid_id = 1) nc
  WHERE s.species IN (SELECT species FROM complete) AND t.species IN (SELECT species FROM complete)
    AND sz_s.c >= 20 AND sz_t.c >= 20
  GROUP BY ALL)
WHERE abs(epsilon) >= 2
