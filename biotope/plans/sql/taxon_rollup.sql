SELECT kingdom, phylum, class_name, order_name, family, genus, list_sort(list(species_id)) AS level_id
FROM (SELECT row_number() OVER (ORDER BY kingdom, phylum, class_name, order_name, family, genus, species) AS species_id, *
      FROM catalog)
WHERE genus <> ''
GROUP BY kingdom, phylum, class_name, order_name, family, genus
