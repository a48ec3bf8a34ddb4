SELECT kingdom, phylum, class_name, order_name, family, genus, species,
       coalesce(min(nullif(accepted_name_id, '')), min(nullif(name_id, ''))) AS catalog_id
FROM bocc GROUP BY ALL
