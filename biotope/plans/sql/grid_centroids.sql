SELECT CAST(g.grid_id AS INTEGER) AS grid_id, (c - g.c0) * (g.r1 - g.r0 + 1) + (r - g.r0) + 1 AS cell,
       CAST((c + 0.5) * g.dx AS DOUBLE) AS x, CAST((r + 0.5) * g.dy AS DOUBLE) AS y
FROM g, range(g.c0, g.c1 + 1) AS cs(c), range(g.r0, g.r1 + 1) AS rs(r)
