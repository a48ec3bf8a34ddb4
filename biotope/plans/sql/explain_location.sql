SELECT q.point_id, q.cell, c.kind, c.item, m.score, cs.cell_score
FROM (
  SELECT p.point_id, (c - g.c0) * (g.r1 - g.r0 + 1) + (r - g.r0) + 1 AS cell
  FROM query_points p CROSS JOIN (SELECT * FROM g WHERE grid_id = 1) g,
       unnest([CAST(floor(p.lon / g.dx) AS BIGINT) - 1, CAST(floor(p.lon / g.dx) AS BIGINT)]) AS cs(c),
       unnest([CAST(floor(p.lat / g.dy) AS BIGINT) - 1, CAST(floor(p.lat / g.dy) AS BIGINT)]) AS rs(r)
  WHERE p.lon IS NOT NULL AND p.lat IS NOT NULL AND NOT isnan(p.lon) AND NOT isnan(p.lat)
    AND c BETWEEN g.c0 AND g.c1 AND r BETWEEN g.r0 AND g.r1
    AND c * g.dx <= p.lon AND p.lon <= (c + 1) * g.dx AND r * g.dy <= p.lat AND p.lat <= (r + 1) * g.dy) q
JOIN (SELECT DISTINCT kind, item, cell FROM covs) c ON c.cell = q.cell
JOIN model m USING (kind, item)
JOIN (SELECT c2.cell, sum(m2.score) AS cell_score
      FROM (SELECT DISTINCT kind, item, cell FROM covs) c2 JOIN model m2 USING (kind, item) GROUP BY c2.cell) cs
  ON cs.cell = q.cell
