SELECT species_id, any_value(lineage) AS lineage, count(DISTINCT record_id) AS records,
       list_sort(coalesce(list(DISTINCT cell) FILTER (WHERE cell IS NOT NULL), [])) AS cells, count(DISTINCT cell) AS n
FROM (
  SELECT i.species_id, p.record_id, c.cell,
         to_json({'kingdom': kingdom, 'phylum': phylum, 'class_name': class_name, 'order_name': order_name, 'family': family})::text AS lineage
  FROM (SELECT row_number() OVER (ORDER BY kingdom, phylum, class_name, order_name, family, genus, species) AS species_id, * FROM catalog) i
  JOIN pts p USING (kingdom, phylum, class_name, order_name, family, genus, species)
  LEFT JOIN (SELECT record_id, cell FROM pcells WHERE grid_id = 3) c USING (record_id)
  WHERE kingdom = 'Plantae' AND p.fossil = 'NO' AND p.event_date <> '')
GROUP BY species_id HAVING count(DISTINCT record_id) > 5
