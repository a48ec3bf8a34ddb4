SELECT species,
       CASE WHEN starts_with(w2, '(') THEN w3 ELSE w2 END AS epithet,
       CASE WHEN starts_with(w2, '(') THEN regexp_replace(regexp_replace(w2, '^\(', ''), '\)$', '') ELSE '' END AS subgenus,
       CASE WHEN starts_with(w2, '(') THEN w4 ELSE w3 END AS infra
FROM (
  SELECT species, coalesce(string_split(species, ' ')[2], '') AS w2, coalesce(string_split(species, ' ')[3], '') AS w3,
         coalesce(string_split(species, ' ')[4], '') AS w4
  FROM (SELECT DISTINCT species FROM bocc))
