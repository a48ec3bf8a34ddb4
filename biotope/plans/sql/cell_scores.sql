SELECT c.cell, any_value(m.ni) AS ni, count(*) AS covariates, sum(m.score) AS score
FROM (SELECT DISTINCT kind, item, cell FROM covs) c JOIN model m USING (kind, item)
GROUP BY c.cell
