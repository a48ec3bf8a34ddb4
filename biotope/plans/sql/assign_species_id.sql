SELECT o.record_id, i.species_id
FROM bocc o JOIN (
  SELECT row_number() OVER (ORDER BY kingdom, phylum, class_name, order_name, family, genus, species) AS species_id, *
  FROM catalog) i
USING (kingdom, phylum, class_name, order_name, family, genus, species)
