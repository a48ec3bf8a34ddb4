SELECT cell, prior, score + prior AS score FROM (
  SELECT c.cell, sum(m.score) AS score,
         CASE WHEN any_value(m.ni) > 0 AND any_value(m.n) - any_value(m.ni) > 0
              THEN round(CAST(ln(any_value(m.ni) / (any_value(m.n) - any_value(m.ni))) AS DECIMAL(38, 12)), 2) END AS prior
  FROM (SELECT DISTINCT kind, item, cell FROM covs) c JOIN model m USING (kind, item)
  GROUP BY c.cell)
