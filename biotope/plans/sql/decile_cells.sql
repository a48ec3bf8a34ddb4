SELECT fold, decile, list_sort(list(cell)) AS cells, count(*) AS n FROM train_deciles GROUP BY fold, decile
