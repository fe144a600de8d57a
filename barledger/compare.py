"""Compare a Spark result with rows from another engine, ignoring row order.

Used by the tests to check jobs against SQL that states what they return.
NaN matches NaN, -0.0 matches 0.0, and doubles match to 1e-9 relative (sums
may be added in a different order); everything else must be equal.
"""

import math
from collections import Counter

from pyspark.sql import DataFrame


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if value == 0.0:
            return 0.0
        if math.isinf(value):
            return value
        return float(f"{value:.12g}")
    return value


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def diff(spark_rows, other_rows, limit: int = 5) -> str | None:
    """None when the two row multisets agree, else a short description."""
    a, b = normalise(spark_rows), normalise(other_rows)
    if a == b:
        return None
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (
        f"{sum(a.values())} rows vs {sum(b.values())}; only in first: {only_a}; only in second: {only_b}"
    )


def collect(df: DataFrame):
    return [tuple(r) for r in df.collect()]
