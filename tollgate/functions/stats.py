"""Guarded statistics: ratios and correlations that return NULL when undefined."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pct_change(new: Column, base: Column, zero_base=0.0) -> Column:
    """``(new - base) * 100 / base``; ``zero_base`` when the base is 0."""
    change = (new.cast("double") - base.cast("double")) * F.lit(100.0) / base.cast("double")
    return F.when(base == 0, F.lit(zero_base).cast("double")).otherwise(change)


def pearson(x: Column, y: Column) -> Column:
    """Pearson r as an aggregate; NULL for fewer than two rows or a constant side.

    Computed as the sample covariance over the product of sample standard
    deviations, which stays NULL (not an error) when a deviation is zero.
    """
    both = x.isNotNull() & y.isNotNull()
    xx = F.when(both, x.cast("double"))
    yy = F.when(both, y.cast("double"))
    return F.try_divide(F.covar_samp(xx, yy), F.stddev_samp(xx) * F.stddev_samp(yy))
