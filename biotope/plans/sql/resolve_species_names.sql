SELECT n.name, i.species_id
FROM (
  SELECT species AS name FROM (
    SELECT row_number() OVER (ORDER BY kingdom, phylum, class_name, order_name, family, genus, species) AS species_id, species
    FROM catalog) WHERE species_id % 7 = 0
  UNION
  SELECT upper(species) FROM (
    SELECT row_number() OVER (ORDER BY kingdom, phylum, class_name, order_name, family, genus, species) AS species_id, species
    FROM catalog) WHERE species_id % 7 = 0
  UNION SELECT 'Nomen nudum') n
LEFT JOIN (
  SELECT row_number() OVER (ORDER BY kingdom, phylum, class_name, order_name, family, genus, species) AS species_id, species
  FROM catalog) i ON i.species = n.name
