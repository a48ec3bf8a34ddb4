SELECT b.bin_id, coalesce(list_sort(list(DISTINCT c.cell) FILTER (WHERE c.cell IS NOT NULL)), []) AS cells,
       count(DISTINCT c.cell) AS n
FROM raster_bins b LEFT JOIN bcells c ON c.bin_id = b.bin_id AND c.grid_id = 1
GROUP BY b.bin_id
