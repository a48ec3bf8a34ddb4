SELECT b.fold, b.decile, b.max_score, b.min_score, b.sum_score, b.avg_score, r.tp, r.fn, r.unscored,
       CASE WHEN r.tp + r.fn > 0 THEN r.tp / (r.tp + r.fn) END AS recall
FROM bounds b JOIN recall r USING (fold, decile)
