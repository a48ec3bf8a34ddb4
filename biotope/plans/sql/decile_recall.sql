SELECT fold, decile, tp, fn, unscored,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM recall
