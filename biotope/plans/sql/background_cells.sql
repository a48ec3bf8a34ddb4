SELECT c.cell FROM range(1, (SELECT n FROM ncells WHERE grid_id = 1) + 1) AS c(cell)
WHERE c.cell NOT IN (SELECT cell FROM tcells)
