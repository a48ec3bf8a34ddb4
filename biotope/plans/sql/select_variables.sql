SELECT DISTINCT 'species' AS kind, species AS item FROM catalog
WHERE species <> '' AND class_name = (
  SELECT class_name FROM bocc WHERE species = (SELECT species FROM target)
  GROUP BY kingdom, phylum, class_name, order_name, family, genus, species
  ORDER BY count(*) DESC, kingdom, phylum, class_name, order_name, family, genus, species LIMIT 1)
UNION ALL
SELECT 'bin', CAST(bin_id AS VARCHAR) FROM raster_bins WHERE layer = 'bio01'
