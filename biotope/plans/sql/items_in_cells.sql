SELECT DISTINCT cell, kind, item FROM (
  SELECT cell, 'species' AS kind, species AS item FROM spc WHERE grid_id = 1
  UNION ALL
  SELECT cell, 'bin', CAST(bin_id AS VARCHAR) FROM bcells WHERE grid_id = 1)
WHERE cell % 97 = 0
