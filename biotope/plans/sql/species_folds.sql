SELECT f.cell, fs.fold, CASE WHEN fs.fold = f.test_fold THEN 'test' ELSE 'train' END AS split, f.is_target
FROM folds f CROSS JOIN range(1, 6) AS fs(fold)
