"""Numeric column expressions: rounding, percent change and missing values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def round2(col: Column | str) -> Column:
    """Round a double to two decimals the way the report always has.

    The value is multiplied by 100 in binary floating point, rounded half to
    even and divided by 100, so 0.125 gives 0.12, 0.545 (slightly above half in
    binary) gives 0.55 and 1.015 gives 1.01. Neither ``F.round`` (half up on the
    decimal value) nor ``F.bround`` (half even on the decimal value) does that.
    Adding 0.0 turns -0.0 into 0.0; NaN and null pass through.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.rint(c * F.lit(100.0)) / F.lit(100.0) + F.lit(0.0)


def pct_change(current: Column | str, previous: Column | str) -> Column:
    """Percent change ``(current - previous) / previous * 100`` in that order.

    A null or zero previous value gives null (never infinity or NaN), and the
    expression never raises, whatever the session's ANSI setting.
    """
    cur = F.col(current) if isinstance(current, str) else current
    prev = F.col(previous) if isinstance(previous, str) else previous
    return F.try_divide(cur - prev, prev) * F.lit(100.0)


def is_missing(col: str, dtype: T.DataType) -> Column:
    """True when a value is null, or NaN for floating-point columns."""
    c = F.col(col)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()
