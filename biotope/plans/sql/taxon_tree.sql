SELECT rank_id, row_number() OVER (PARTITION BY rank_id ORDER BY name, kingdom, phylum, class_name, order_name, family, genus, species) AS pos,
       (row_number() OVER (PARTITION BY rank_id ORDER BY name, kingdom, phylum, class_name, order_name, family, genus, species) - 1) // 10 + 1 AS page,
       kingdom, phylum, class_name, order_name, family, genus, species, level_id, len(level_id) AS n
FROM (
  SELECT r AS rank_id, [kingdom, phylum, class_name, order_name, family, genus, species][r] AS name, kingdom,
         CASE WHEN r >= 2 THEN phylum END AS phylum, CASE WHEN r >= 3 THEN class_name END AS class_name,
         CASE WHEN r >= 4 THEN order_name END AS order_name, CASE WHEN r >= 5 THEN family END AS family,
         CASE WHEN r >= 6 THEN genus END AS genus, CASE WHEN r >= 7 THEN species END AS species,
         list_sort(list(species_id)) AS level_id
  FROM (SELECT row_number() OVER (ORDER BY kingdom, phylum, class_name, order_name, family, genus, species) AS species_id, * FROM catalog),
       range(1, 8) AS ranks(r)
  GROUP BY ALL)
WHERE name <> ''
