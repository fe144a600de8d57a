"""Editions of a made-up report: whole, side by side, and safe from failed publications."""

import math

import pytest
from pyspark.sql import functions as F

from barledger.plans.publication import editions, publish, read_all_editions, read_edition
from barledger.schema import STORED_REPORT_SCHEMA
from tests.helpers import D


def rows(*values):
    return [(isin, D(day), p, p, p, p, None, change) for isin, day, p, change in values]


def read(df):
    return sorted((r["ISIN"], r["Date"].day, r["closing_price_eur"], str(r["change_prev_closing_pct"])) for r in df.collect())


def test_editions(spark, tmp_path):
    root = str(tmp_path / "published")
    frame = lambda *v: spark.createDataFrame(rows(*v), STORED_REPORT_SCHEMA)
    assert editions(spark, root) == [] and read_edition(spark, root).count() == 0
    first = frame(("A", "2024-01-01", 1.0, math.nan), ("A", "2024-01-02", 2.0, math.inf), ("B", "2024-01-03", 3.0, None))
    assert publish(spark, root, first) == 1
    one = [("A", 1, 1.0, "nan"), ("A", 2, 2.0, "inf"), ("B", 3, 3.0, "None")]
    open_reader = read_edition(spark, root)
    assert read(open_reader) == one

    # Only the 2nd and 3rd are new; the 3rd has no row any more.
    assert publish(spark, root, frame(("A", "2024-01-02", 9.0, 1.0), ("C", "2024-01-01", 7.0, 1.0)), [D("2024-01-02"), D("2024-01-03")]) == 2
    two = [("A", 1, 1.0, "nan"), ("A", 2, 9.0, "1.0")]
    assert read(read_edition(spark, root)) == two
    assert read(open_reader) == one and read(read_edition(spark, root, 1)) == one
    files = read_edition(spark, root, 2, first="2024-01-02").inputFiles()
    assert files and all("day=2024-01-02" in f for f in files)

    broken = first.withColumn("closing_price_eur", F.when(F.col("ISIN") == "B", F.raise_error("stopped").cast("double")).otherwise(0.0))
    with pytest.raises(Exception, match="stopped"):
        publish(spark, root, broken)
    assert editions(spark, root) == [1, 2] and read(read_edition(spark, root)) == two
    with pytest.raises(ValueError, match="edition 3"):
        read_edition(spark, root, 3)
    assert publish(spark, root, frame()) == 3
    assert read_edition(spark, root).count() == 0
    counts = read_all_editions(spark, root).groupBy("edition").count().collect()
    assert sorted(map(tuple, counts)) == [(1, 3), (2, 2)]
