SELECT cell, count(DISTINCT species) FILTER (WHERE species IS NOT NULL) AS species_n,
       count(DISTINCT bin_id) FILTER (WHERE bin_id IS NOT NULL) AS bins_n
FROM (
  SELECT cell, species, NULL AS bin_id FROM spc WHERE grid_id = 1
  UNION ALL
  SELECT cell, NULL, bin_id FROM bcells WHERE grid_id = 1)
GROUP BY cell
