occ AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY record_id
      ORDER BY batch_no, loaded_at, updated_on::text, kingdom, phylum, class_name, order_name, family, genus, species,
               species_search, infra_category, author, lon::text, lat::text, altitude::text,
               uncertainty::text, event_date, collect_day::text, collect_month::text, collect_year::text,
               fossil, accepted_name_id, name_id, project, country, state, locality, collector, institution,
               url) AS rn
    FROM specimen_records)
  WHERE rn = 1),
bocc AS (
  SELECT record_id, coalesce(kingdom, '') AS kingdom, coalesce(phylum, '') AS phylum,
         coalesce(class_name, '') AS class_name, coalesce(order_name, '') AS order_name,
         coalesce(family, '') AS family, coalesce(genus, '') AS genus, coalesce(species, '') AS species,
         coalesce(event_date, '') AS event_date, coalesce(project, '') AS project, fossil, lon, lat,
         accepted_name_id, name_id, url, batch_no, loaded_at, updated_on
  FROM occ),
g AS (
  SELECT grid_id, dx, dy,
         CAST(floor(xmin / dx) AS BIGINT) AS c0, CAST(ceil(xmax / dx) AS BIGINT) - 1 AS c1,
         CAST(floor(ymin / dy) AS BIGINT) AS r0, CAST(ceil(ymax / dy) AS BIGINT) - 1 AS r1
  FROM grids),
pts AS (
  SELECT * FROM bocc WHERE lon IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat)),
pcells AS (
  SELECT p.record_id, p.species, g.grid_id, (c - g.c0) * (g.r1 - g.r0 + 1) + (r - g.r0) + 1 AS cell
  FROM pts p CROSS JOIN g,
       unnest([CAST(floor(p.lon / g.dx) AS BIGINT) - 1, CAST(floor(p.lon / g.dx) AS BIGINT)]) AS cs(c),
       unnest([CAST(floor(p.lat / g.dy) AS BIGINT) - 1, CAST(floor(p.lat / g.dy) AS BIGINT)]) AS rs(r)
  WHERE c BETWEEN g.c0 AND g.c1 AND r BETWEEN g.r0 AND g.r1
    AND c * g.dx <= p.lon AND p.lon <= (c + 1) * g.dx
    AND r * g.dy <= p.lat AND p.lat <= (r + 1) * g.dy),
spc AS (SELECT DISTINCT grid_id, species, cell FROM pcells),
bcells AS (
  SELECT DISTINCT g.grid_id, b.bin_id, (c - g.c0) * (g.r1 - g.r0 + 1) + (r - g.r0) + 1 AS cell
  FROM raster_pixels px JOIN raster_bins b ON px.layer = b.layer AND px.category = b.category
  CROSS JOIN g,
       unnest([CAST(floor(px.x / g.dx) AS BIGINT) - 1, CAST(floor(px.x / g.dx) AS BIGINT)]) AS cs(c),
       unnest([CAST(floor(px.y / g.dy) AS BIGINT) - 1, CAST(floor(px.y / g.dy) AS BIGINT)]) AS rs(r)
  WHERE c BETWEEN g.c0 AND g.c1 AND r BETWEEN g.r0 AND g.r1
    AND c * g.dx <= px.x AND px.x <= (c + 1) * g.dx
    AND r * g.dy <= px.y AND px.y <= (r + 1) * g.dy),
ncells AS (SELECT grid_id, (c1 - c0 + 1) * (r1 - r0 + 1) AS n FROM g),
target AS (
  SELECT species FROM bocc GROUP BY species ORDER BY count(*) DESC, species LIMIT 1),
catalog AS (
  SELECT kingdom, phylum, class_name, order_name, family, genus, species, count(*) AS records
  FROM bocc GROUP BY ALL),
complete AS (
  SELECT DISTINCT species FROM catalog
  WHERE kingdom <> '' AND phylum <> '' AND class_name <> '' AND order_name <> ''
    AND family <> '' AND genus <> '' AND species <> ''),
tcells AS (SELECT cell FROM spc WHERE grid_id = 1 AND species = (SELECT species FROM target)),
covs AS (
  SELECT 'species' AS kind, species AS item, cell FROM spc
  WHERE grid_id = 1 AND species IN (SELECT species FROM complete) AND species <> (SELECT species FROM target)
  UNION ALL
  SELECT 'bin', CAST(bin_id AS VARCHAR), cell FROM bcells WHERE grid_id = 1),
counts AS (
  SELECT kind, item, (SELECT count(*) FROM tcells) AS ni, count(*) AS nj,
         count(*) FILTER (WHERE cell IN (SELECT cell FROM tcells)) AS nij,
         (SELECT n FROM ncells WHERE grid_id = 1) AS n
  FROM covs GROUP BY kind, item),
model AS (
  SELECT kind, item, ni, nj, nij, n,
    round(CAST(nj * ((nij + a / 2) / (nj + a) - p) / sqrt(nj * p * (1 - p)) AS DECIMAL(38, 12)), 2) AS epsilon,
    round(CAST(ln(((nij + a / 2) / (ni + a)) / ((nj - nij + a / 2) / (n - ni + a))) AS DECIMAL(38, 12)), 2) AS score
  FROM (SELECT *, 1.0 / n AS a, (ni + 1.0 / n) / (n + 2.0 / n) AS p FROM counts WHERE nj >= 5)),
folds AS (
  SELECT cell, is_target,
         (row_number() OVER (PARTITION BY is_target ORDER BY md5('42:' || CAST(cell AS VARCHAR)), cell) - 1) % 5 + 1 AS test_fold
  FROM (SELECT u.cell, u.cell IN (SELECT cell FROM tcells) AS is_target
        FROM range(1, (SELECT n FROM ncells WHERE grid_id = 1) + 1) AS u(cell))),
fmodel AS (
  SELECT fold, kind, item, ni, nj, nij, n,
    round(CAST(nj * ((nij + a / 2) / (nj + a) - p) / sqrt(nj * p * (1 - p)) AS DECIMAL(38, 12)), 2) AS epsilon,
    round(CAST(ln(((nij + a / 2) / (ni + a)) / ((nj - nij + a / 2) / (n - ni + a))) AS DECIMAL(38, 12)), 2) AS score
  FROM (
    SELECT fc.*, 1.0 / big_n AS a, (ni + 1.0 / big_n) / (n + 2.0 / big_n) AS p
    FROM (
      SELECT k.fold, k.kind, k.item,
             (SELECT count(*) FROM tcells t JOIN folds f USING (cell) WHERE f.test_fold <> k.fold) AS ni,
             count(*) AS nj,
             count(*) FILTER (WHERE k.cell IN (SELECT cell FROM tcells)) AS nij,
             (SELECT n FROM ncells WHERE grid_id = 1) - (SELECT count(*) FROM folds WHERE test_fold = k.fold) AS n,
             (SELECT n FROM ncells WHERE grid_id = 1) AS big_n
      FROM (SELECT fs.fold, c.kind, c.item, c.cell
            FROM range(1, 6) AS fs(fold), covs c JOIN folds f USING (cell)
            WHERE f.test_fold <> fs.fold) k
      GROUP BY k.fold, k.kind, k.item HAVING count(*) >= 5) fc)),
fscores AS (
  SELECT m.fold, c.cell, sum(m.score) AS score, any_value(m.ni) AS ni
  FROM (SELECT DISTINCT kind, item, cell FROM covs) c JOIN fmodel m USING (kind, item)
  GROUP BY m.fold, c.cell),
cellrows AS (
  SELECT s.fold, s.cell, 'train' AS split, s.ni, s.score
  FROM fscores s JOIN folds f USING (cell) WHERE f.test_fold <> s.fold
  UNION ALL
  SELECT f.test_fold, f.cell, 'test', 0, s.score
  FROM folds f LEFT JOIN fscores s ON s.fold = f.test_fold AND s.cell = f.cell),
train_deciles AS (
  SELECT fold, cell, score, ntile(10) OVER (PARTITION BY fold ORDER BY score, cell) AS decile
  FROM cellrows WHERE split = 'train'),
bounds AS (
  SELECT fold, decile, max(score) AS max_score, min(score) AS min_score, sum(score) AS sum_score,
         round(CAST(avg(score) AS DECIMAL(38, 12)), 2) AS avg_score
  FROM train_deciles GROUP BY fold, decile),
heldout AS (
  SELECT c.fold, c.cell, c.score FROM cellrows c
  WHERE c.split = 'test' AND c.cell IN (SELECT cell FROM tcells)),
recall AS (
  SELECT b.fold, b.decile,
         count(*) FILTER (WHERE h.score >= b.min_score) AS tp,
         count(*) FILTER (WHERE h.score < b.min_score) AS fn,
         count(*) FILTER (WHERE h.cell IS NOT NULL AND h.score IS NULL) AS unscored
  FROM bounds b LEFT JOIN heldout h ON h.fold = b.fold
  GROUP BY b.fold, b.decile),
hot_lineage AS (
  SELECT kingdom, phylum, class_name, order_name, family, genus, species FROM bocc
  WHERE species = (SELECT species FROM target)
  GROUP BY ALL ORDER BY count(*) DESC, kingdom, phylum, class_name, order_name, family, genus, species LIMIT 1),
fam_cells AS (
  SELECT DISTINCT s.cell FROM spc s
  WHERE s.grid_id = 1 AND s.species IN (SELECT species FROM catalog WHERE family = (SELECT family FROM hot_lineage))),
order_cells AS (
  SELECT DISTINCT l.order_name AS node, s.cell
  FROM spc s JOIN (
    SELECT DISTINCT order_name, species FROM catalog
    WHERE kingdom <> '' AND phylum <> '' AND class_name <> '' AND order_name <> ''
      AND family <> '' AND genus <> '' AND species <> '') l USING (species)
  WHERE s.grid_id = 1)
