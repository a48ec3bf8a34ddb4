SELECT row_number() OVER (ORDER BY score DESC, cell) AS pos, cell, score FROM (
  SELECT c.cell, sum(m.score) AS score
  FROM (SELECT DISTINCT kind, item, cell FROM covs) c JOIN model m USING (kind, item)
  GROUP BY c.cell)
QUALIFY pos <= 100
