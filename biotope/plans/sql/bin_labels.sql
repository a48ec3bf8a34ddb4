SELECT bin_id,
  CASE WHEN type = 1 THEN layer
       WHEN contains(label, 'Precipit') THEN layer || ' ' || printf('%.2f', CAST(lo AS DOUBLE)) || ' mm - ' || printf('%.2f', CAST(hi AS DOUBLE)) || ' mm'
       ELSE layer || ' ' || printf('%.2f', lo / 10.0) || ' ºC - ' || printf('%.2f', hi / 10.0) || ' ºC' END AS name
FROM (SELECT *, TRY_CAST(split_part(split_part(tag, ':', 1), '.', 1) AS INTEGER) AS lo,
                TRY_CAST(split_part(split_part(tag, ':', 2), '.', 1) AS INTEGER) AS hi FROM raster_bins)
