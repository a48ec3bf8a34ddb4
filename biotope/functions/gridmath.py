"""Exact grid arithmetic on fixed-point integers.

Cell sizes are decimals (0.1 is not exact in binary), so a coordinate on a
cell border must be recognised exactly. Coordinates are turned into integers
of ``1e-12`` units (the double's decimal value rounded to 12 places) and cell
sizes into the same units; floor division and "on a border" are then exact
long arithmetic, which stays inside generated code and needs no BigDecimal.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fixed-point units per coordinate unit (12 decimal places).
SCALE = 10**12


def fixed(x: Column) -> Column:
    """Coordinate as a long count of 1e-12 units."""
    return F.round(x.cast("double") * float(SCALE)).cast("long")


def units(d: Decimal) -> int:
    """A decimal cell size in 1e-12 units; it must be a whole number of them."""
    u = Decimal(d) * SCALE
    if u != u.to_integral_value() or u <= 0:
        raise ValueError(f"cell size {d} is not a positive multiple of 1e-12")
    return int(u)


def with_closed_range(df: DataFrame, lo: str, hi: str, x: Column, d: Column) -> DataFrame:
    """Add the first and last index k whose closed interval [k*d, (k+1)*d]
    holds x; ``d`` is the cell size in fixed-point units. A value on a
    border belongs to both neighbours."""
    xu, m = f"{hi}__u", f"{hi}__m"
    df = df.withColumn(xu, fixed(x))
    df = df.withColumn(m, F.pmod(F.col(xu), d))
    df = df.withColumn(hi, ((F.col(xu) - F.col(m)) / d).cast("long").cast("int"))
    return df.withColumn(lo, F.when(F.col(m) == 0, F.col(hi) - 1).otherwise(F.col(hi)).cast("int")).drop(xu, m)


def floor_div_value(x, d) -> int:
    """Exact floor(x / d) for Python decimals."""
    x, d = Decimal(x), Decimal(d)
    k = int((x / d).to_integral_value(rounding="ROUND_FLOOR"))
    while k * d > x:
        k -= 1
    while (k + 1) * d <= x:
        k += 1
    return k
