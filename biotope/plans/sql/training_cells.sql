SELECT fs.fold, s.species, count(*) AS n
FROM spc s JOIN folds f USING (cell) CROSS JOIN range(1, 6) AS fs(fold)
WHERE s.grid_id = 1 AND f.test_fold <> fs.fold AND s.cell % 101 <> 0
GROUP BY fs.fold, s.species
