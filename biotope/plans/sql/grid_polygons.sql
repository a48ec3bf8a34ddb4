SELECT CAST(g.grid_id AS INTEGER) AS grid_id, (c - g.c0) * (g.r1 - g.r0 + 1) + (r - g.r0) + 1 AS cell,
       CAST(c AS INTEGER) AS gcol, CAST(r AS INTEGER) AS grow,
       CAST(c * g.dx AS DOUBLE) AS x0, CAST(r * g.dy AS DOUBLE) AS y0,
       CAST((c + 1) * g.dx AS DOUBLE) AS x1, CAST((r + 1) * g.dy AS DOUBLE) AS y1
FROM g, range(g.c0, g.c1 + 1) AS cs(c), range(g.r0, g.r1 + 1) AS rs(r)
