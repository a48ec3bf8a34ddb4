"""Niche analyses inside a region, against SQL that gets the region's cells as a table."""

import os

import duckdb
import pytest

from biotope.plans import niche
from biotope.plans.inputs import Inputs
from biotope.sql.oracles import PRELUDE, SQL_DIR
from compare import assert_same_rows
from conftest import data_dir

STATISTICS = """
round(CAST(nj * ((nij + a / 2) / (nj + a) - p) / sqrt(nj * p * (1 - p)) AS DECIMAL(38, 12)), 2) AS epsilon,
round(CAST(ln(((nij + a / 2) / (ni + a)) / ((nj - nij + a / 2) / (n - ni + a))) AS DECIMAL(38, 12)), 2) AS score
"""

IN_REGION = f"""
SELECT kind, item, ni, nj, nij, n, {STATISTICS} FROM (
  SELECT *, 1.0 / n AS a, (ni + 1.0 / n) / (n + 2.0 / n) AS p FROM (
    SELECT kind, item, count(*) AS nj, count(*) FILTER (WHERE cell IN (SELECT cell FROM tcells)) AS nij,
           (SELECT count(*) FROM region_cells) AS n, (SELECT count(*) FROM tcells JOIN region_cells USING (cell)) AS ni
    FROM covs JOIN region_cells USING (cell) GROUP BY kind, item HAVING count(*) >= 5))
"""

CUSTOM = f"""
, second AS (
  SELECT species FROM bocc WHERE species <> '' GROUP BY species ORDER BY count(*) DESC, species LIMIT 1 OFFSET 1
), used AS (
  SELECT DISTINCT p.species, p.cell FROM pcells p JOIN bocc b USING (record_id) JOIN region_cells USING (cell)
  WHERE grid_id = 1 AND fossil = 'NO' AND regexp_full_match(split_part(event_date, '-', 1), '[0-9]+')
    AND TRY_CAST(split_part(event_date, '-', 1) AS INT) BETWEEN 1950 AND 2020
), wanted AS (
  SELECT 'species' AS kind, species AS item, cell FROM used
  WHERE species <> (SELECT species FROM second) AND species IN (
    SELECT species FROM catalog WHERE lower(kingdom) LIKE 'fungi%' AND phylum <> '' AND class_name <> '' AND order_name <> ''
      AND family <> '' AND genus <> '' AND species <> '')
  UNION ALL
  SELECT 'bin', b.bin_id::text, cell FROM bcells b JOIN region_cells USING (cell) JOIN raster_bins r USING (bin_id)
  WHERE grid_id = 1 AND r.layer IN ('bio01', 'bio12')
), aim AS (
  SELECT cell FROM used WHERE species = (SELECT species FROM second) AND cell % 101 <> 0
), fitted AS (
  SELECT kind, item, ni, n, {STATISTICS} FROM (
    SELECT *, (ni + a) / (n + 2 * a) AS p FROM (
      SELECT kind, item, count(*) AS nj, count(*) FILTER (WHERE cell IN (SELECT cell FROM aim)) AS nij, (SELECT count(*) FROM aim) AS ni,
             (SELECT count(*) FROM region_cells WHERE cell % 101 <> 0) AS n, (SELECT 1.0 / count(*) FROM region_cells) AS a
      FROM wanted GROUP BY kind, item HAVING count(*) >= 5))
)
SELECT cell, count(*) AS covariates, sum(score) + any_value(prior) AS score, 1 / (1 + exp(-(sum(score) + any_value(prior))::double)) AS probability
FROM wanted JOIN (SELECT *, CASE WHEN ni > 0 AND ni < n THEN round(ln(ni / (n - ni)), 2)::decimal(18, 2) END AS prior FROM fitted) USING (kind, item)
GROUP BY cell
"""


@pytest.mark.parametrize(("job", "statement"), [(niche.region_niche_associations, IN_REGION), (niche.custom_niche_map, CUSTOM)])
def test_analysis_in_region_matches_sql(spark, job, statement):
    base = data_dir("sf0.01")
    con = duckdb.connect()
    for f in os.listdir(base):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(base, f)}')")
    con.register("region_cells", niche.region_cells_of(Inputs(spark, base), 3).select("cell").toArrow())
    want = con.execute(f"WITH {(SQL_DIR / PRELUDE).read_text()} {statement}").df()
    assert len(want) > 20
    assert_same_rows(job(spark, base).toPandas(), want, list(want.columns))
