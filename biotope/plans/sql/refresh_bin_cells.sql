SELECT b.bin_id,
       CASE WHEN b.layer = 'bio12' AND fresh.cells IS NOT NULL THEN fresh.cells ELSE coalesce(old.cells, []) END AS cells
FROM raster_bins b
LEFT JOIN (SELECT bin_id, list_sort(list(DISTINCT cell)) AS cells FROM bcells WHERE grid_id = 1 GROUP BY bin_id) fresh USING (bin_id)
LEFT JOIN (SELECT bin_id, list_sort(list(DISTINCT cell)) AS cells FROM bcells WHERE grid_id = 2 GROUP BY bin_id) old USING (bin_id)
