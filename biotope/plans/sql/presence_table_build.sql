SELECT CAST(grid_id AS INTEGER) AS grid_id, kind, count(*) AS rows, count(DISTINCT item) AS items FROM (
  SELECT grid_id, 'species' AS kind, species AS item, cell FROM spc
  UNION ALL
  SELECT grid_id, 'bin', CAST(bin_id AS VARCHAR), cell FROM bcells)
GROUP BY grid_id, kind
