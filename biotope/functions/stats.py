"""Association statistics as JVM-side column expressions.

For a target occupying ``ni`` of ``n`` cells and a covariate occupying ``nj``
cells, ``nij`` of them shared with the target, with smoothing ``a``:

    p       = (ni + a) / (n + 2a)
    epsilon = nj * ((nij + a/2) / (nj + a) - p) / sqrt(nj * p * (1 - p))
    score   = ln(((nij + a/2) / (ni + a)) / ((nj - nij + a/2) / (n - ni + a)))

epsilon is a binomial z-score of the covariate's hit rate against the base
rate, score the log of a smoothed likelihood ratio. Both are NULL where a
denominator, a square-root argument or a log argument is not positive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type of reported statistics and of per-cell score sums.
STAT_DECIMAL = "decimal(18,2)"


def _c(x) -> Column:
    """A column given as Column, column name or literal number."""
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def epsilon(nj, nij, ni, n, a) -> Column:
    """Smoothed binomial z-score; NULL where undefined."""
    nj, nij, ni, n, a = (_c(v).cast("double") for v in (nj, nij, ni, n, a))
    p_den = n + 2 * a
    p = ni + a
    p = F.when(p_den > 0, F.try_divide(p, p_den))
    var = nj * p * (1 - p)
    hit_den = nj + a
    value = F.try_divide(nj * (F.try_divide(nij + a / 2, hit_den) - p), F.sqrt(var))
    return F.when((var > 0) & (hit_den != 0) & p.isNotNull(), value)


def score(nj, nij, ni, n, a) -> Column:
    """Natural log of the smoothed likelihood ratio; NULL where undefined."""
    nj, nij, ni, n, a = (_c(v).cast("double") for v in (nj, nij, ni, n, a))
    num = nij + a / 2
    num_den = ni + a
    alt = nj - nij + a / 2
    alt_den = n - ni + a
    ok = (num_den != 0) & (alt_den != 0)
    ratio_num = F.try_divide(num, num_den)
    ratio_den = F.try_divide(alt, alt_den)
    ok = ok & (ratio_den != 0)
    ratio = F.try_divide(ratio_num, ratio_den)
    return F.when(ok & (ratio > 0), F.log(ratio))


def round2(x: Column) -> Column:
    """Round half away from zero to two places as ``decimal(18,2)``.

    The double is first widened to an exact decimal, so the rounding acts on
    its shortest decimal text (1.005 becomes 1.01) rather than on binary.
    """
    safe = F.when(~F.isnan(x), x)
    return F.round(safe.cast("decimal(38,12)"), 2).cast(STAT_DECIMAL)


def log_odds_prior(ni, n) -> Column:
    """ln(ni / (n - ni)) rounded to two places; NULL when ni = 0 or ni >= n."""
    ni, n = _c(ni).cast("double"), _c(n).cast("double")
    return F.when((ni > 0) & (n - ni > 0), round2(F.log(F.try_divide(ni, n - ni))))


def logistic(s) -> Column:
    """Probability 1 / (1 + exp(-s))."""
    s = _c(s).cast("double")
    return 1.0 / (1.0 + F.exp(-s))
