"""The daily table bucketed by instrument: right closes, no shuffle, days replaced."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from barledger.operators.daily import with_previous_close
from barledger.schema import DAILY_STORE_SCHEMA
from barledger.sources.clustered import create_clustered_store, read_clustered_store, replace_clustered_days


def _daily(spark, rows):
    # Made-up daily rows: instrument, date and close.
    return spark.createDataFrame([(i, dt.date.fromisoformat(d), c, c, c, c, 1) for i, d, c in rows], DAILY_STORE_SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    name = f"daily_{uuid.uuid4().hex[:8]}"
    rows = [("A", "2023-12-29", 1.0), ("A", "2024-01-02", 2.0), ("B", "2024-01-02", 5.0), ("A", "2024-01-03", 3.0)]
    create_clustered_store(_daily(spark, rows), name, str(tmp_path / name), buckets=4)
    yield name
    spark.sql(f"DROP TABLE {name}")


def _closes(spark, table):
    found = with_previous_close(read_clustered_store(spark, table)).orderBy("ISIN", "Date")
    return [(r["ISIN"], str(r["Date"]), r["closing_price"], r["previous_closing_price"]) for r in found.collect()]


def test_previous_closes_need_no_exchange(spark, table):
    closes = with_previous_close(read_clustered_store(spark, table))
    plan = closes._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "Exchange" not in plan
    assert _closes(spark, table) == [
        ("A", "2023-12-29", 1.0, None), ("A", "2024-01-02", 2.0, 1.0), ("A", "2024-01-03", 3.0, 2.0), ("B", "2024-01-02", 5.0, None),
    ]


def test_replaced_days(spark, table):
    # The second of January loses A and gets C; a new year begins.
    replace_clustered_days(_daily(spark, [("B", "2024-01-02", 6.0), ("C", "2024-01-02", 9.0), ("B", "2025-01-02", 7.0)]), table)
    replace_clustered_days(_daily(spark, []), table)
    assert _closes(spark, table) == [
        ("A", "2023-12-29", 1.0, None), ("A", "2024-01-03", 3.0, 1.0),
        ("B", "2024-01-02", 6.0, None), ("B", "2025-01-02", 7.0, 6.0), ("C", "2024-01-02", 9.0, None),
    ]
    files = spark.table(table).select(F.input_file_name().alias("f"), "year").distinct().groupBy("year").count().collect()
    assert all(r["count"] <= 4 for r in files)
    plan = with_previous_close(read_clustered_store(spark, table))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
