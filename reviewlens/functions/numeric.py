"""Numeric column rules: usable prices and a guarded Pearson r."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def real_number(c) -> Column:
    """Not NULL and not NaN."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x)


def positive_price(c) -> Column:
    """A real price above zero (NULL and NaN are not above zero)."""
    x = _col(c)
    return real_number(x) & (x > 0)


def clamp_unit(r: Column) -> Column:
    """Keep a correlation inside [-1, 1] against last-bit rounding; NULL and
    NaN (an infinite value, or a variance too small to hold) give NULL."""
    return F.when(real_number(r), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def pearson_agg(x, y) -> Column:
    """Pearson r of (x, y) as an aggregate, NULL when undefined.

    Built from the centred co-moment and variances that Spark merges
    across partitions, so it keeps precision on large means.  It is NULL
    with fewer than two pairs, or when x or y is constant: the min/max
    test catches constants that rounding between partitions would turn
    into a small non-zero variance.
    """
    x, y = _col(x), _col(y)
    defined = (F.count(F.lit(1)) >= 2) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(defined, clamp_unit(r))


def pearson_from_sums(n, sx, sy, sxy, sxx, syy, ranges_differ: Column | None = None) -> Column:
    """Pearson r from the count and the five raw sums.

    ``r = (n*Sxy - Sx*Sy) / sqrt((n*Sxx - Sx^2) * (n*Syy - Sy^2))``; NULL
    when n < 2, when ``ranges_differ`` is false, or when either factor under
    the root is not positive.
    """
    n, sx, sy, sxy, sxx, syy = (_col(c) for c in (n, sx, sy, sxy, sxx, syy))
    n = n.cast("double")
    numerator = n * sxy - sx * sy
    left = n * sxx - sx * sx
    right = n * syy - sy * sy
    ok = (n >= 2) & (left > 0) & (right > 0)
    if ranges_differ is not None:
        ok = ok & ranges_differ
    return F.when(ok, clamp_unit(numerator / F.sqrt(left * right)))
