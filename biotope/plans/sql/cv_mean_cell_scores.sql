SELECT cell, CAST(count(*) AS INTEGER) AS folds, avg(score) AS mean_score
FROM cellrows WHERE split = 'train' GROUP BY cell
