SELECT DISTINCT species, family FROM catalog
WHERE kingdom <> '' AND phylum <> '' AND class_name <> '' AND order_name <> ''
  AND family <> '' AND genus <> '' AND species <> ''
