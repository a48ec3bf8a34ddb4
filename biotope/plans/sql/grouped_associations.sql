SELECT family, genus, ni, nj, nij,
  round(CAST(nj * ((nij + a / 2) / (nj + a) - p) / sqrt(nj * p * (1 - p)) AS DECIMAL(38, 12)), 2) AS epsilon,
  round(CAST(ln(((nij + a / 2) / (ni + a)) / ((nj - nij + a / 2) / (n - ni + a))) AS DECIMAL(38, 12)), 2) AS score
FROM (
  SELECT gc.kingdom, gc.phylum, gc.class_name, gc.order_name, gc.family, gc.genus,
         (SELECT count(DISTINCT cell) FROM fam_cells) AS ni, count(*) AS nj,
         count(*) FILTER (WHERE gc.cell IN (SELECT cell FROM fam_cells)) AS nij,
         (SELECT n FROM ncells WHERE grid_id = 1) AS n,
         1.0 / (SELECT n FROM ncells WHERE grid_id = 1) AS a,
         ((SELECT count(DISTINCT cell) FROM fam_cells) + 1.0 / (SELECT n FROM ncells WHERE grid_id = 1))
           / ((SELECT n FROM ncells WHERE grid_id = 1) + 2.0 / (SELECT n FROM ncells WHERE grid_id = 1)) AS p
  FROM (
    SELECT DISTINCT l.kingdom, l.phylum, l.class_name, l.order_name, l.family, l.genus, s.cell
    FROM spc s JOIN (
      SELECT DISTINCT kingdom, phylum, class_name, order_name, family, genus, species FROM catalog
      WHERE kingdom <> '' AND phylum <> '' AND class_name <> '' AND order_name <> ''
        AND family <> '' AND genus <> '' AND species <> ''
        AND family <> (SELECT family FROM hot_lineage)) l USING (species)
    WHERE s.grid_id = 1) gc
  GROUP BY ALL
  HAVING count(*) >= 5)
