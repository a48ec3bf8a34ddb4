"""Regular grids: catalogue arithmetic, generated cells and point lookup.

A grid is one row of the catalogue ``grids(grid_id, resolution, srid, dx, dy,
xmin, ymin, xmax, ymax)``. Cells are anchored at (0, 0): column ``c`` spans
``[c*dx, (c+1)*dx]`` and row ``r`` spans ``[r*dy, (r+1)*dy]``; the grid covers
columns ``floor(xmin/dx) .. ceil(xmax/dx) - 1`` and rows likewise. The cell id
is ``(c - c0) * R + (r - r0) + 1`` with ``R`` the number of rows.

The catalogue is a handful of rows, so its rows are read once as parameters
(:class:`GridSpec`) and enter plans as literals: cell arithmetic is then
constant-folded and stays inside whole-stage code generation, with no join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotope.functions.gridmath import floor_div_value, units, with_closed_range


@dataclass(frozen=True)
class GridSpec:
    grid_id: int
    dx: Decimal
    dy: Decimal
    c0: int
    c1: int
    r0: int
    r1: int

    @property
    def ncols(self) -> int:
        return self.c1 - self.c0 + 1

    @property
    def nrows(self) -> int:
        return self.r1 - self.r0 + 1

    @property
    def ncells(self) -> int:
        return self.ncols * self.nrows

    def cell(self, c: int, r: int) -> int:
        return (c - self.c0) * self.nrows + (r - self.r0) + 1


def _dec(v) -> Decimal:
    # a double's shortest text is its decimal value, as Spark casts it
    return v if isinstance(v, Decimal) else Decimal(repr(float(v)))


def spec_from_row(row, compat_bounds: bool = False) -> GridSpec:
    dx, dy = _dec(row.dx), _dec(row.dy)
    xmin, ymin, xmax, ymax = (_dec(getattr(row, k)) for k in ("xmin", "ymin", "xmax", "ymax"))

    def start(v: Decimal, d: Decimal) -> int:
        if compat_bounds:
            return int(v / d)  # toward zero, skipping a partial first cell
        return floor_div_value(v, d)

    return GridSpec(
        grid_id=int(row.grid_id),
        dx=dx,
        dy=dy,
        c0=start(xmin, dx),
        c1=-floor_div_value(-xmax, dx) - 1,
        r0=start(ymin, dy),
        r1=-floor_div_value(-ymax, dy) - 1,
    )


def read_specs(grids: DataFrame, grid: int | Sequence[int] | None = None, compat_bounds: bool = False) -> list[GridSpec]:
    """Catalogue rows of the chosen grids (default: all) as parameters."""
    df = grids.select("grid_id", "dx", "dy", "xmin", "ymin", "xmax", "ymax")
    if grid is not None:
        ids = [grid] if isinstance(grid, int) else list(grid)
        df = df.where(F.col("grid_id").isin(ids))
    rows = df.orderBy("grid_id").collect()
    specs = [spec_from_row(r, compat_bounds) for r in rows]
    if grid is not None and not specs:
        raise ValueError(f"grid {grid} is not in the catalogue")
    return specs


def grid_spec(grids: DataFrame, compat_bounds: bool = False) -> DataFrame:
    """The catalogue with each grid's first/last column and row and shape."""
    specs = read_specs(grids, compat_bounds=compat_bounds)
    spark = grids.sparkSession
    rows = [(s.grid_id, s.dx, s.dy, s.c0, s.c1, s.r0, s.r1, s.ncols, s.nrows, s.ncells) for s in specs]
    return spark.createDataFrame(
        rows,
        "grid_id int, dx decimal(18,9), dy decimal(18,9), c0 int, c1 int, r0 int, r1 int, "
        "ncols int, nrows int, ncells long",
    )


def _as_specs(grids: DataFrame | Sequence[GridSpec] | GridSpec, grid=None) -> list[GridSpec]:
    if isinstance(grids, GridSpec):
        return [grids]
    if isinstance(grids, DataFrame):
        return read_specs(grids, grid)
    return list(grids)


def _spec_struct(s: GridSpec) -> Column:
    return F.struct(
        F.lit(s.grid_id).alias("grid_id"),
        F.lit(s.dx).cast("decimal(18,9)").alias("dx"),
        F.lit(s.dy).cast("decimal(18,9)").alias("dy"),
        F.lit(s.c0).alias("c0"),
        F.lit(s.c1).alias("c1"),
        F.lit(s.r0).alias("r0"),
        F.lit(s.r1).alias("r1"),
        F.lit(s.nrows).alias("nrows"),
        F.lit(units(s.dx)).cast("long").alias("dxu"),
        F.lit(units(s.dy)).cast("long").alias("dyu"),
    )


SPEC_COLUMNS = ["dx", "dy", "c0", "c1", "r0", "r1", "nrows", "dxu", "dyu"]


def with_grids(df: DataFrame, specs: Sequence[GridSpec]) -> DataFrame:
    """Add ``grid_id`` and the spec columns; with several grids each row is
    repeated once per grid (a literal array, no join)."""
    if len(specs) == 1:
        s = _spec_struct(specs[0])
        return df.withColumns({c: s[c] for c in ["grid_id", *SPEC_COLUMNS]})
    arr = F.array(*[_spec_struct(s) for s in specs])
    out = df.withColumn("_g", F.explode(arr))
    return out.withColumns({c: F.col("_g")[c] for c in ["grid_id", *SPEC_COLUMNS]}).drop("_g")


def cell_id(c: Column, r: Column) -> Column:
    return ((c - F.col("c0")).cast("long") * F.col("nrows") + (r - F.col("r0")) + 1).alias("cell")


def points_to_cells(
    points: DataFrame,
    grids: DataFrame | Sequence[GridSpec] | GridSpec,
    grid: int | Sequence[int] | None = None,
    x: str = "lon",
    y: str = "lat",
    keep_index: bool = False,
) -> DataFrame:
    """Every (row, grid, cell) whose closed rectangle holds the row's point.

    A point inside a cell gives one row, on an inner edge two, on an inner
    corner four; points off the grid, or with a NULL or NaN coordinate, give
    none. The output keeps the input columns and adds ``grid_id`` and
    ``cell`` (and ``gcol``, ``grow`` with ``keep_index``).
    """
    specs = _as_specs(grids, grid)
    cols = points.columns
    valid = points.where(
        F.col(x).isNotNull() & F.col(y).isNotNull() & ~F.isnan(F.col(x)) & ~F.isnan(F.col(y))
    )
    # Points far outside every grid go first: the cell arithmetic can't hold their coordinates.
    west, east = min(s.c0 * s.dx for s in specs), max((s.c1 + 1) * s.dx for s in specs)
    south, north = min(s.r0 * s.dy for s in specs), max((s.r1 + 1) * s.dy for s in specs)
    valid = valid.where(F.col(x).between(float(west) - 1, float(east) + 1) & F.col(y).between(float(south) - 1, float(north) + 1))
    g = with_grids(valid, specs)
    g = with_closed_range(g, "_cxl", "_cxh", F.col(x), F.col("dxu"))
    g = with_closed_range(g, "_ryl", "_ryh", F.col(y), F.col("dyu"))
    g = g.select(
        *cols,
        "grid_id",
        "c0",
        "r0",
        "nrows",
        F.greatest("_cxl", "c0").alias("_clo"),
        F.least("_cxh", "c1").alias("_chi"),
        F.greatest("_ryl", "r0").alias("_rlo"),
        F.least("_ryh", "r1").alias("_rhi"),
    ).where((F.col("_clo") <= F.col("_chi")) & (F.col("_rlo") <= F.col("_rhi")))
    g = g.withColumn("gcol", F.explode(F.sequence("_clo", "_chi"))).withColumn(
        "grow", F.explode(F.sequence("_rlo", "_rhi"))
    )
    extra = ["gcol", "grow"] if keep_index else []
    return g.select(*cols, "grid_id", cell_id(F.col("gcol"), F.col("grow")), *extra)


def grid_polygons(
    grids: DataFrame | Sequence[GridSpec] | GridSpec,
    grid: int | Sequence[int] | None = None,
    compat_bounds: bool = False,
) -> DataFrame:
    """All cells of the chosen grids (default: every grid) with their index
    and rectangle, bounds computed as exact decimals and given as doubles.

    Cells are generated by ``spark.range`` over the grid's cell count, so
    generation is spread over the cluster however fine the grid is.
    """
    if isinstance(grids, DataFrame):
        spark = grids.sparkSession
        specs = read_specs(grids, grid, compat_bounds)
    else:
        specs = _as_specs(grids)
        from pyspark.sql import SparkSession

        spark = SparkSession.getActiveSession()
    parts = []
    for s in specs:
        idx = spark.range(s.ncells)
        dx = F.lit(s.dx).cast("decimal(18,9)")
        dy = F.lit(s.dy).cast("decimal(18,9)")
        gcol = (F.floor(F.col("id") / s.nrows) + s.c0).cast("int")
        grow = (F.col("id") % s.nrows + s.r0).cast("int")
        cells = idx.select(F.lit(s.grid_id).alias("grid_id"), (F.col("id") + 1).alias("cell"), gcol.alias("gcol"), grow.alias("grow"))
        parts.append(
            cells.select(
                "grid_id",
                "cell",
                "gcol",
                "grow",
                (F.col("gcol") * dx).cast("double").alias("x0"),
                (F.col("grow") * dy).cast("double").alias("y0"),
                ((F.col("gcol") + 1) * dx).cast("double").alias("x1"),
                ((F.col("grow") + 1) * dy).cast("double").alias("y1"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def grid_centroids(grids: DataFrame | Sequence[GridSpec], grid: int | Sequence[int] | None = None) -> DataFrame:
    """One centre point per generated cell."""
    specs = _as_specs(grids, grid)
    half = F.lit(Decimal("0.5")).cast("decimal(2,1)")
    parts = []
    for s in specs:
        cells = grid_polygons([s])
        dx = F.lit(s.dx).cast("decimal(18,9)")
        dy = F.lit(s.dy).cast("decimal(18,9)")
        parts.append(
            cells.select(
                "grid_id",
                "cell",
                ((F.col("gcol") + half) * dx).cast("double").alias("x"),
                ((F.col("grow") + half) * dy).cast("double").alias("y"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def grid_refined(grids: DataFrame | Sequence[GridSpec], grid: int, nsegs: int) -> DataFrame:
    """Cells as closed rings of ``4*nsegs + 1`` vertices, anticlockwise from
    the lower-left corner, each side cut into ``nsegs`` equal steps."""
    if nsegs < 1:
        raise ValueError("nsegs must be at least 1")
    (s,) = _as_specs(grids, grid)
    cells = grid_polygons([s])
    n = F.lit(nsegs)
    dx = F.lit(s.dx).cast("decimal(18,9)")
    dy = F.lit(s.dy).cast("decimal(18,9)")

    def coord(index: Column, steps: Column, size: Column) -> Column:
        # (index * nsegs + steps) * size / nsegs: integer steps, one division
        return (index * n + steps).cast("double") * size.cast("double") / float(nsegs)

    c, r = F.col("gcol"), F.col("grow")
    steps = F.sequence(F.lit(0), F.lit(nsegs - 1))
    zero = F.lit(0)
    bottom = F.transform(steps, lambda i: F.struct(coord(c, i, dx).alias("x"), coord(r, zero, dy).alias("y")))
    right = F.transform(steps, lambda i: F.struct(coord(c, n, dx).alias("x"), coord(r, i, dy).alias("y")))
    top = F.transform(steps, lambda i: F.struct(coord(c, n - i, dx).alias("x"), coord(r, n, dy).alias("y")))
    left = F.transform(steps, lambda i: F.struct(coord(c, zero, dx).alias("x"), coord(r, n - i, dy).alias("y")))
    close = F.array(F.struct(coord(c, zero, dx).alias("x"), coord(r, zero, dy).alias("y")))
    ring = F.concat(bottom, right, top, left, close)
    return cells.select("grid_id", "cell", ring.alias("ring")).withColumn("n_vertices", F.size("ring"))


def universe_cells(grids: DataFrame | Sequence[GridSpec], grid: int | None = None) -> DataFrame:
    """(grid_id, n): the number of cells of a grid, from its shape alone."""
    (s,) = _as_specs(grids, grid)
    spark = grids.sparkSession if isinstance(grids, DataFrame) else None
    from pyspark.sql import SparkSession

    spark = spark or SparkSession.getActiveSession()
    return spark.createDataFrame([(s.grid_id, s.ncells)], "grid_id int, n long")
