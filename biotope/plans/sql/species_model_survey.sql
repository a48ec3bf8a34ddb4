SELECT species, decile, any_value(cells) AS cells, sum(tp) AS tp, sum(fn) AS fn, sum(unscored) AS unscored,
       CASE WHEN sum(tp + fn) > 0 THEN sum(tp) / sum(tp + fn) END AS recall
FROM (
  WITH aims AS (
    SELECT species, count(*) AS cells FROM spc WHERE grid_id = 2 AND species <> '' GROUP BY species HAVING count(*) >= 20),
  dealt AS (
    SELECT species, cells, cell, there, (row_number() OVER (PARTITION BY species, there ORDER BY md5('42:' || cell::text), cell) - 1) % 5 + 1 AS test_fold
    FROM (SELECT a.species, a.cells, u.cell, s.cell IS NOT NULL AS there
          FROM aims a CROSS JOIN range(1, (SELECT n FROM ncells WHERE grid_id = 2) + 1) AS u(cell)
          LEFT JOIN spc s ON s.grid_id = 2 AND s.species = a.species AND s.cell = u.cell)),
  sized AS (
    SELECT species, fold, count(*) FILTER (WHERE test_fold <> fold) AS n, count(*) FILTER (WHERE test_fold <> fold AND there) AS ni, 1.0 / count(*) AS a
    FROM dealt, range(1, 6) AS k(fold) GROUP BY species, fold),
  fitted AS (
    SELECT species, fold, bin_id,
           round(CAST(ln(((nij + a / 2) / (ni + a)) / ((nj - nij + a / 2) / (n - ni + a))) AS DECIMAL(38, 12)), 2) AS score
    FROM (SELECT d.species, fold, bin_id, count(*) AS nj, count(*) FILTER (WHERE there) AS nij
          FROM dealt d JOIN bcells b ON b.grid_id = 2 AND b.cell = d.cell JOIN range(1, 6) AS k(fold) ON fold <> test_fold
          GROUP BY ALL HAVING count(*) >= 5) JOIN sized USING (species, fold)),
  scored AS (
    SELECT f.species, f.fold, b.cell, sum(f.score) AS score FROM fitted f JOIN bcells b ON b.grid_id = 2 AND b.bin_id = f.bin_id GROUP BY ALL),
  least AS (
    SELECT species, fold, decile, min(score) AS least
    FROM (SELECT s.*, ntile(10) OVER (PARTITION BY s.species, s.fold ORDER BY s.score, s.cell) AS decile
          FROM scored s JOIN dealt d ON d.species = s.species AND d.cell = s.cell AND d.test_fold <> s.fold) GROUP BY ALL)
  SELECT l.species, l.decile, any_value(d.cells) AS cells, count(*) FILTER (WHERE s.score >= l.least) AS tp,
         count(*) FILTER (WHERE s.score < l.least) AS fn, count(*) FILTER (WHERE s.score IS NULL) AS unscored
  FROM least l JOIN dealt d ON d.species = l.species AND d.test_fold = l.fold AND d.there
  LEFT JOIN scored s ON s.species = d.species AND s.fold = l.fold AND s.cell = d.cell
  GROUP BY l.species, l.fold, l.decile)
GROUP BY species, decile
