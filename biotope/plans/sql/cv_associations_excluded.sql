SELECT fold, kind, item, ni, nj, nij, n,
       round(CAST(nj * ((nij + a / 2) / (nj + a) - p) / sqrt(nj * p * (1 - p)) AS DECIMAL(38, 12)), 2) AS epsilon,
       round(CAST(ln(((nij + a / 2) / (ni + a)) / ((nj - nij + a / 2) / (n - ni + a))) AS DECIMAL(38, 12)), 2) AS score
FROM (
  SELECT *, (ni + a) / (n + 2 * a) AS p
  FROM (
    SELECT s.fold, c.kind, c.item, any_value(s.ni) AS ni, count(*) AS nj, count(*) FILTER (WHERE f.is_target) AS nij, any_value(s.n) AS n,
           any_value(1.0 / s.big_n) AS a
    FROM covs c JOIN folds f USING (cell)
    JOIN (SELECT k.fold, count(*) FILTER (WHERE f.test_fold <> k.fold AND f.cell % 101 <> 0) AS n,
                 count(*) FILTER (WHERE f.test_fold <> k.fold AND f.cell % 101 <> 0 AND f.is_target) AS ni, count(*) AS big_n
          FROM folds f, range(1, 6) AS k(fold) GROUP BY k.fold) s ON f.test_fold <> s.fold
    WHERE c.cell % 101 <> 0
    GROUP BY s.fold, c.kind, c.item HAVING count(*) >= 5))
