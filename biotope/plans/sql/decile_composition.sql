SELECT d.fold, d.decile, c.kind, c.item, count(DISTINCT d.cell) AS cells, m.nj, m.epsilon, m.score
FROM train_deciles d JOIN (SELECT DISTINCT kind, item, cell FROM covs) c ON c.cell = d.cell
JOIN fmodel m ON m.fold = d.fold AND m.kind = c.kind AND m.item = c.item
GROUP BY d.fold, d.decile, c.kind, c.item, m.nj, m.epsilon, m.score
