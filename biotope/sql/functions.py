"""SQL functions for users' own tables.

``register_functions`` installs session-scoped SQL functions (bodies are SQL
expressions, so they inline into Catalyst plans and stay in generated code):

- ``epsilon(alpha, nj, nij, ni, n)`` and ``score(alpha, nj, nij, ni, n)``:
  the association statistics (score is the log of the likelihood ratio);
  NULL where undefined.
- ``likelihood_ratio(alpha, nj, nij, ni, n)``: the ratio itself.
- ``array_intersection(a, b)``: sorted distinct common elements.
- ``normalize_cells(a)``: sorted distinct elements without NULL.
- ``regular_grid(dx, dy, xmin, ymin, xmax, ymax)``: table function of the
  cells covering a box, anchored at (0, 0): ``gcol, grow, cell, x0, y0, x1,
  y1``.
- ``regular_grid_centroids(...)``: the same cells as centre points.

Concatenating cell arrays across a group is the built-in
``flatten(collect_list(cells))``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_P = "((ni + alpha) / (n + 2 * alpha))"

_DEFINITIONS = [
    f"""CREATE OR REPLACE TEMPORARY FUNCTION epsilon(alpha DOUBLE, nj DOUBLE, nij DOUBLE, ni DOUBLE, n DOUBLE)
    RETURNS DOUBLE RETURN
    CASE WHEN n + 2 * alpha > 0 AND nj + alpha <> 0 AND nj * {_P} * (1 - {_P}) > 0
         THEN nj * ((nij + alpha / 2) / (nj + alpha) - {_P}) / sqrt(nj * {_P} * (1 - {_P})) END""",
    """CREATE OR REPLACE TEMPORARY FUNCTION likelihood_ratio(alpha DOUBLE, nj DOUBLE, nij DOUBLE, ni DOUBLE, n DOUBLE)
    RETURNS DOUBLE RETURN
    CASE WHEN ni + alpha <> 0 AND n - ni + alpha <> 0 AND nj - nij + alpha / 2 <> 0
         THEN ((nij + alpha / 2) / (ni + alpha)) / ((nj - nij + alpha / 2) / (n - ni + alpha)) END""",
    """CREATE OR REPLACE TEMPORARY FUNCTION score(alpha DOUBLE, nj DOUBLE, nij DOUBLE, ni DOUBLE, n DOUBLE)
    RETURNS DOUBLE RETURN
    CASE WHEN likelihood_ratio(alpha, nj, nij, ni, n) > 0 THEN ln(likelihood_ratio(alpha, nj, nij, ni, n)) END""",
    """CREATE OR REPLACE TEMPORARY FUNCTION array_intersection(a ARRAY<BIGINT>, b ARRAY<BIGINT>)
    RETURNS ARRAY<BIGINT> RETURN array_sort(array_intersect(a, b))""",
    """CREATE OR REPLACE TEMPORARY FUNCTION normalize_cells(a ARRAY<BIGINT>)
    RETURNS ARRAY<BIGINT> RETURN array_sort(array_distinct(array_compact(a)))""",
    """CREATE OR REPLACE TEMPORARY FUNCTION regular_grid(
        dx DECIMAL(18,9), dy DECIMAL(18,9), xmin DOUBLE, ymin DOUBLE, xmax DOUBLE, ymax DOUBLE)
    RETURNS TABLE (gcol BIGINT, grow BIGINT, cell BIGINT, x0 DOUBLE, y0 DOUBLE, x1 DOUBLE, y1 DOUBLE)
    RETURN
    WITH b AS (
      SELECT CAST(floor(CAST(xmin AS DECIMAL(38,12)) / dx) AS BIGINT) AS c0,
             CAST(ceil(CAST(xmax AS DECIMAL(38,12)) / dx) AS BIGINT) - 1 AS c1,
             CAST(floor(CAST(ymin AS DECIMAL(38,12)) / dy) AS BIGINT) AS r0,
             CAST(ceil(CAST(ymax AS DECIMAL(38,12)) / dy) AS BIGINT) - 1 AS r1),
    cols AS (SELECT explode(sequence(c0, c1)) AS gcol, c0, r0, r1 FROM b WHERE c0 <= c1 AND r0 <= r1),
    cells AS (SELECT gcol, explode(sequence(r0, r1)) AS grow, c0, r0, r1 FROM cols)
    SELECT gcol, grow, (gcol - c0) * (r1 - r0 + 1) + (grow - r0) + 1 AS cell,
           CAST(gcol * dx AS DOUBLE), CAST(grow * dy AS DOUBLE),
           CAST((gcol + 1) * dx AS DOUBLE), CAST((grow + 1) * dy AS DOUBLE)
    FROM cells""",
    """CREATE OR REPLACE TEMPORARY FUNCTION regular_grid_centroids(
        dx DECIMAL(18,9), dy DECIMAL(18,9), xmin DOUBLE, ymin DOUBLE, xmax DOUBLE, ymax DOUBLE)
    RETURNS TABLE (cell BIGINT, x DOUBLE, y DOUBLE)
    RETURN SELECT cell, CAST((gcol + 0.5) * dx AS DOUBLE), CAST((grow + 0.5) * dy AS DOUBLE)
    FROM regular_grid(dx, dy, xmin, ymin, xmax, ymax)""",
]

FUNCTIONS = [
    "epsilon",
    "likelihood_ratio",
    "score",
    "array_intersection",
    "normalize_cells",
    "regular_grid",
    "regular_grid_centroids",
]


def register_functions(spark: SparkSession) -> list[str]:
    """Install the library's SQL functions in the session; returns their names."""
    for ddl in _DEFINITIONS:
        spark.sql(ddl)
    return list(FUNCTIONS)


def sql_functions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the functions and use them over the grid catalogue: per grid,
    the number of cells and the bounds of its generated cells, from the SQL
    grid generator alone."""
    register_functions(spark)
    spark.read.parquet(f"{base_dir}/grids.parquet").createOrReplaceTempView("grids")
    return spark.sql(
        """
        SELECT g.grid_id, count(*) AS cells, min(c.x0) AS x0, min(c.y0) AS y0, max(c.x1) AS x1, max(c.y1) AS y1,
               max(c.cell) AS last_cell
        FROM grids AS g, LATERAL regular_grid(g.dx, g.dy, g.xmin, g.ymin, g.xmax, g.ymax) AS c
        GROUP BY g.grid_id
        """
    )
