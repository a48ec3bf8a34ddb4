UNPIVOT (
  SELECT
    count(*) FILTER (WHERE kingdom IS NULL) AS kingdom_n, count(*) FILTER (WHERE kingdom = '') AS kingdom_b,
    count(*) FILTER (WHERE phylum IS NULL) AS phylum_n, count(*) FILTER (WHERE phylum = '') AS phylum_b,
    count(*) FILTER (WHERE class_name IS NULL) AS class_name_n, count(*) FILTER (WHERE class_name = '') AS class_name_b,
    count(*) FILTER (WHERE order_name IS NULL) AS order_name_n, count(*) FILTER (WHERE order_name = '') AS order_name_b,
    count(*) FILTER (WHERE family IS NULL) AS family_n, count(*) FILTER (WHERE family = '') AS family_b,
    count(*) FILTER (WHERE genus IS NULL) AS genus_n, count(*) FILTER (WHERE genus = '') AS genus_b,
    count(*) FILTER (WHERE species IS NULL) AS species_n, count(*) FILTER (WHERE species = '') AS species_b,
    count(*) FILTER (WHERE infra_category IS NULL) AS infra_category_n, count(*) FILTER (WHERE infra_category = '') AS infra_category_b,
    count(*) FILTER (WHERE project IS NULL) AS project_n, count(*) FILTER (WHERE project = '') AS project_b,
    count(*) FILTER (WHERE event_date IS NULL) AS event_date_n, count(*) FILTER (WHERE event_date = '') AS event_date_b
  FROM specimen_records)
ON (kingdom_n, kingdom_b) AS kingdom, (phylum_n, phylum_b) AS phylum, (class_name_n, class_name_b) AS class_name,
   (order_name_n, order_name_b) AS order_name, (family_n, family_b) AS family, (genus_n, genus_b) AS genus,
   (species_n, species_b) AS species, (infra_category_n, infra_category_b) AS infra_category,
   (project_n, project_b) AS project, (event_date_n, event_date_b) AS event_date
INTO NAME column_name VALUE blanked, already_blank
