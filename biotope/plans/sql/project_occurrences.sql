SELECT record_id, kingdom, phylum, class_name, order_name, family, genus, species, event_date, project,
       (lon IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat)) AS has_point
FROM bocc
