"""Hand-made bars with worked-out daily report values."""

import math

from pyspark.sql import functions as F

from barledger.operators.daily import daily_report
from tests.helpers import D, bars_frame

# Made-up bars. Mnemonic None stands for a missing value in a column the
# report does not use.
GOLDEN_BARS = [
    ("A", "2022-03-11", "15:00", 11.0, 11.5, 10.5, 20, "ok"),
    ("A", "2022-03-11", "08:00", 10.0, 10.5, 9.5, 10, "ok"),
    ("A", "2022-03-14", "08:00", 12.0, 12.5, 11.0, 30, "ok"),
    ("A", "2022-03-14", "16:00", 13.2, 13.5, 13.0, 40, "ok"),
    ("A", "2022-03-14", "17:00", 99.0, 99.0, 99.0, 50, None),
    ("A", "2022-03-15", "09:00", 9.9, 10.0, 9.0, 60, "ok"),
    ("B", "2022-03-11", "08:00", 0.125, 0.545, 0.125, 1, "ok"),
    ("B", "2022-03-15", "08:00", 1.015, 1.015, 1.015, 2, "ok"),
    ("C", "2022-03-14", "08:00", 0.0, 0.0, 0.0, 3, "ok"),
    ("C", "2022-03-15", "08:00", 6.0, 6.0, 6.0, 4, "ok"),
    ("C", "2022-03-15", "08:00", 5.0, 5.0, 5.0, 5, "ok"),
    ("D", "2022-03-15", "08:00", 7.0, float("nan"), 7.0, 6, "ok"),
]

EXPECTED = {
    ("A", D("2022-03-11")): (10.0, 11.0, 9.5, 11.5, 30, None),
    ("A", D("2022-03-14")): (12.0, 13.2, 11.0, 13.5, 70, 20.0),
    ("A", D("2022-03-15")): (9.9, 9.9, 9.0, 10.0, 60, -25.0),
    ("B", D("2022-03-11")): (0.12, 0.12, 0.12, 0.55, 1, None),
    ("B", D("2022-03-15")): (1.01, 1.01, 1.01, 1.01, 2, 712.0),
    ("C", D("2022-03-14")): (0.0, 0.0, 0.0, 0.0, 3, None),
    ("C", D("2022-03-15")): (5.0, 6.0, 5.0, 6.0, 9, None),
}


def test_golden_report(spark):
    rows = daily_report(bars_frame(spark, GOLDEN_BARS)).collect()
    got = {(r[0], r[1]): tuple(r[2:]) for r in rows}
    assert got == EXPECTED


def test_report_ignores_row_order_and_partitioning(spark):
    bars = bars_frame(spark, GOLDEN_BARS)
    a = sorted(map(tuple, daily_report(bars).collect()))
    b = sorted(map(tuple, daily_report(bars.repartition(7).orderBy(F.rand(3))).collect()))
    assert a == b


def test_rounding_is_half_even_on_binary_value(spark):
    from barledger.functions.numeric import round2

    values = [0.125, 0.545, 1.015, -0.001, 2.675, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round2("x")).collect()]
    assert got[:5] == [0.12, 0.55, 1.01, 0.0, 2.68]
    assert math.copysign(1.0, got[3]) == 1.0
    assert math.isnan(got[5]) and got[6] is None


def test_rounding_matches_numpy_on_a_grid(spark):
    import numpy as np

    from barledger.functions.numeric import round2

    grid = spark.range(-100000, 100001).select((F.col("id") / F.lit(1000.0)).alias("x"))
    got = grid.select("x", round2("x").alias("r")).toPandas()
    expected = np.round(got["x"].to_numpy(), 2) + 0.0
    assert (got["r"].to_numpy() == expected).all()


def test_zero_previous_close_gives_null(spark):
    from barledger.functions.numeric import pct_change

    df = spark.createDataFrame([(5.0, 0.0), (5.0, -0.0), (5.0, None), (0.0, 0.0), (6.0, 4.0)], "c double, p double")
    got = [r[0] for r in df.select(pct_change("c", "p")).collect()]
    assert got == [None, None, None, None, 50.0]


def test_selected_columns_narrow_the_completeness_check(spark):
    from barledger.operators.clean import drop_incomplete, select_source

    bars = bars_frame(spark, GOLDEN_BARS)
    # The 17:00 bar of A misses only Mnemonic, which select_source drops;
    # D's NaN high price is still checked.
    narrowed = drop_incomplete(select_source(bars))
    assert narrowed.count() == len(GOLDEN_BARS) - 1
    assert narrowed.columns[:2] == ["isin", "trade_date"]
