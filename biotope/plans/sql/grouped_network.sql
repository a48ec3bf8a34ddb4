SELECT source, target, nij,
  round(CAST(nj * ((nij + a / 2) / (nj + a) - p) / sqrt(nj * p * (1 - p)) AS DECIMAL(38, 12)), 2) AS epsilon,
  round(CAST(ln(((nij + a / 2) / (ni + a)) / ((nj - nij + a / 2) / (n - ni + a))) AS DECIMAL(38, 12)), 2) AS score
FROM (
  SELECT s.node AS source, t.node AS target, count(*) AS nij, zs.c AS ni, zt.c AS nj, nc.n,
         1.0 / nc.n AS a, (zs.c + 1.0 / nc.n) / (nc.n + 2.0 / nc.n) AS p
  FROM order_cells s JOIN order_cells t ON s.cell = t.cell AND s.node <> t.node
  JOIN (SELECT node, count(*) AS c FROM order_cells GROUP BY node) zs ON zs.node = s.node
  JOIN (SELECT node, count(*) AS c FROM order_cells GROUP BY node) zt ON zt.node = t.node
  CROSS JOIN (SELECT n FROM ncells WHERE grid_id = 1) nc
  WHERE zs.c >= 20 AND zt.c >= 20
  GROUP BY ALL)
WHERE abs(epsilon) >= 2
