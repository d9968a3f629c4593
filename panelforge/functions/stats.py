"""Aggregate expressions with the null and zero-variance rules the
profiling, evaluation and forecasting operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pearson(y, x) -> Column:
    """Pearson correlation over rows where both sides are non-null.

    Null for fewer than two pairs or when either side has zero variance
    (``corr`` would raise a division by zero under ANSI mode).
    """
    y, x = _col(y), _col(x)
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def ols_slope(y, x) -> Column:
    """Least-squares slope of y on x over complete pairs; null if x is constant."""
    y, x = _col(y), _col(x)
    return F.try_divide(F.regr_sxy(y, x), F.regr_sxx(y, x))


def ols_intercept(y, x) -> Column:
    y, x = _col(y), _col(x)
    return F.regr_avgy(y, x) - ols_slope(y, x) * F.regr_avgx(y, x)


def safe_ratio(num, den) -> Column:
    """num / den as a double, 0 when den is 0 (metric convention)."""
    num, den = _col(num), _col(den)
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true (null counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))
