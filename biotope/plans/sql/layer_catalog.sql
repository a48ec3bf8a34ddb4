SELECT b.layer, b.bins, b.labelled, coalesce(c.cells, 0) AS cells
FROM (SELECT layer, count(*) AS bins, count(DISTINCT label) AS labelled FROM raster_bins GROUP BY layer) b
LEFT JOIN (
  SELECT px.layer, count(DISTINCT (c - g.c0) * (g.r1 - g.r0 + 1) + (r - g.r0) + 1) AS cells
  FROM raster_pixels px CROSS JOIN (SELECT * FROM g WHERE grid_id = 1) g,
       unnest([CAST(floor(px.x / g.dx) AS BIGINT) - 1, CAST(floor(px.x / g.dx) AS BIGINT)]) AS cs(c),
       unnest([CAST(floor(px.y / g.dy) AS BIGINT) - 1, CAST(floor(px.y / g.dy) AS BIGINT)]) AS rs(r)
  WHERE px.category IS NOT NULL AND c BETWEEN g.c0 AND g.c1 AND r BETWEEN g.r0 AND g.r1
    AND c * g.dx <= px.x AND px.x <= (c + 1) * g.dx AND r * g.dy <= px.y AND px.y <= (r + 1) * g.dy
  GROUP BY px.layer) c USING (layer)
