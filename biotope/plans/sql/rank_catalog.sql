SELECT CAST(id AS INTEGER) AS id, rank_column, level_size,
       (SELECT list_sort(list(grid_id)) FROM grids) AS available_grids
FROM (
  SELECT 1 AS id, 'kingdom' AS rank_column, count(DISTINCT kingdom) FILTER (WHERE kingdom <> '') AS level_size FROM bocc
  UNION ALL SELECT 2, 'phylum', count(DISTINCT phylum) FILTER (WHERE phylum <> '') FROM bocc
  UNION ALL SELECT 3, 'class_name', count(DISTINCT class_name) FILTER (WHERE class_name <> '') FROM bocc
  UNION ALL SELECT 4, 'order_name', count(DISTINCT order_name) FILTER (WHERE order_name <> '') FROM bocc
  UNION ALL SELECT 5, 'family', count(DISTINCT family) FILTER (WHERE family <> '') FROM bocc
  UNION ALL SELECT 6, 'genus', count(DISTINCT genus) FILTER (WHERE genus <> '') FROM bocc
  UNION ALL SELECT 7, 'species', count(DISTINCT species) FILTER (WHERE species <> '') FROM bocc)
