SELECT CAST(row_number() OVER (ORDER BY records DESC, species, kingdom, phylum, class_name, order_name, family, genus) AS INTEGER) AS pos,
       species, records
FROM catalog WHERE contains(lower(species), 'lo')
QUALIFY pos <= 25
