SELECT b.fold, b.decile, p.prior, b.max_score + p.prior AS max_score, b.min_score + p.prior AS min_score,
       s.sum_score, s.avg_score, r.tp, r.fn, r.unscored, CASE WHEN r.tp + r.fn > 0 THEN r.tp / (r.tp + r.fn) END AS recall
FROM bounds b JOIN recall r USING (fold, decile)
JOIN (SELECT DISTINCT fold, CAST(round(ln(ni / (n - ni)), 2) AS DECIMAL(18, 2)) AS prior FROM fmodel WHERE ni > 0 AND ni < n) p USING (fold)
JOIN (SELECT t.fold, t.decile, sum(t.score + p.prior) AS sum_score, round(CAST(avg(t.score + p.prior) AS DECIMAL(38, 12)), 2) AS avg_score
      FROM train_deciles t JOIN (SELECT DISTINCT fold, CAST(round(ln(ni / (n - ni)), 2) AS DECIMAL(18, 2)) AS prior FROM fmodel) p USING (fold)
      GROUP BY t.fold, t.decile) s USING (fold, decile)
