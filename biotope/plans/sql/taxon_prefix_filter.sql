SELECT species_id, species FROM (
  SELECT row_number() OVER (ORDER BY kingdom, phylum, class_name, order_name, family, genus, species) AS species_id, *
  FROM catalog)
WHERE (starts_with(lower(kingdom), 'plant') OR starts_with(lower(kingdom), 'fun'))
  AND (starts_with(lower(genus), 'a') OR starts_with(lower(genus), 'b')) AND species <> ''
