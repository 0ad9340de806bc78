"""Null-safe arithmetic, rounding, label transforms and correlation as Spark columns.

All of these are built-in expressions, so they stay inside whole-stage code
generation. Division and correlation return null instead of raising on a zero
divisor or a constant column, which Spark's ANSI mode would otherwise do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num: Column | str, den: Column | str) -> Column:
    """``num / den``, null when either is null or ``den`` is 0."""
    return F.try_divide(col_of(num), col_of(den))


def round2(c: Column | str) -> Column:
    """Round to 2 places: ``x * 100`` rounded half to even in double precision, over 100.

    Gives 0.12 for 0.125, 1.01 for 1.015 and 2.68 for 2.675, as NumPy does.
    """
    return F.rint(col_of(c) * F.lit(100.0)) / F.lit(100.0)


def log_target(c: Column | str) -> Column:
    """Training label ``log(1 + y)``."""
    return F.log1p(col_of(c).cast("double"))


def inverse_target(z: Column | str, floor_zero: bool = True) -> Column:
    """``exp(clip(z, -20, 20)) - 1``, optionally floored at 0; null stays null."""
    z = col_of(z)
    value = F.expm1(F.least(F.greatest(z, F.lit(-20.0)), F.lit(20.0)))
    if floor_zero:
        value = F.greatest(value, F.lit(0.0))
    return F.when(z.isNotNull(), value)


def safe_corr(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation over rows where both are non-null; null when undefined.

    Uses the regression sums, which skip incomplete pairs, and divides with
    ``try_divide`` so that a constant column gives null instead of an error.
    """
    x, y = col_of(x).cast("double"), col_of(y).cast("double")
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    return F.try_divide(sxy, F.sqrt(sxx * syy))


def norm_status(c: Column | str) -> Column:
    """Order status trimmed of spaces and lower-cased."""
    return F.lower(F.trim(col_of(c)))


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, as bigint (0 when none)."""
    return F.count(F.when(cond, F.lit(1)))


def safe_name(value: str) -> str:
    """Column-name form of a category value: '-' becomes '_' and '+' becomes '_plus'."""
    return value.replace("-", "_").replace("+", "_plus")
