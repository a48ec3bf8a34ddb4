SELECT cell, ntile(10) OVER (ORDER BY score, cell) AS decile FROM (
  SELECT c.cell, sum(m.score) AS score
  FROM (SELECT DISTINCT kind, item, cell FROM covs) c JOIN model m USING (kind, item)
  GROUP BY c.cell)
