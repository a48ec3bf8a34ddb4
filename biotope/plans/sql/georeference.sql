SELECT status, count(*) AS records FROM (
  SELECT CASE WHEN lon IS NULL OR lat IS NULL OR isnan(lon) OR isnan(lat) THEN 'missing'
              WHEN lat < -90 OR lat > 90 OR lon < -180 OR lon > 180 THEN 'out_of_range'
              ELSE 'ok' END AS status
  FROM bocc)
GROUP BY status
