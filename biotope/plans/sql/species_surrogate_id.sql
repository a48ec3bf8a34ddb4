SELECT row_number() OVER (ORDER BY kingdom, phylum, class_name, order_name, family, genus, species) AS species_id,
       kingdom, phylum, class_name, order_name, family, genus, species
FROM catalog
