"""Reading delivered CSV files, listing them, and writing sinks."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from barledger.sources.ledger import read_ledger, record_dates
from barledger.sources.sinks import csv_sink, keyed_path, parquet_sink
from tests.helpers import write_text

HEADER = "ISIN,Mnemonic,SecurityDesc,SecurityType,Currency,SecurityID,Date,Time,StartPrice,MaxPrice,MinPrice,EndPrice,TradedVolume,NumberOfTrades"
# Made-up rows covering null tokens, quoting and a short line.
GOOD = "\n".join(
    [
        HEADER,
        'DE0001,NA,"ACME, INC",Common stock,EUR,7,2024-09-02,08:00,1.5,2,1,1.5,10,1',
        'DE0001,ACM,"SAY ""HI""",ETF,EUR,7,2024-09-02,08:01,NaN,2,1,1.5,,1',
        'DE0001,ACM," PADDED ",ETF,EUR,7,2024-09-02,08:02,1.5,2,1,1.5,10',
        "DE0001,N/A,,ETF,#N/A,7,2024-09-02,08:03,1.5,2,1,1.5,10,1",
    ]
) + "\n"


@pytest.fixture()
def root(tmp_path):
    r = str(tmp_path / "src")
    write_text(f"{r}/2024-09-02/2024-09-02_am.csv", GOOD)
    write_text(f"{r}/2024-09-02/notes.txt", "not a bar file\n")
    write_text(f"{r}/2024-09-03/2024-09-03_am.csv", HEADER + "\n")
    write_text(f"{r}/resend_2024-09-02/2024-09-02_am.csv", HEADER + "\nDE0002,X,Y,ETF,EUR,8,2024-09-02,09:00,3,3,3,3,1,1\n")
    return r


def test_csv_sink_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("a, b", ' "q" ', 1.5), (None, "", None)], "x string, y string, z double")
    path = str(tmp_path / "out")
    csv_sink(df, path)
    back = spark.read.schema(df.schema).option("header", True).option("escape", '"').csv(path)
    assert sorted(map(tuple, back.collect()), key=str)[0][0] in ("a, b", None)
    assert ("a, b", ' "q" ', 1.5) in [tuple(r) for r in back.collect()]


def test_parquet_sink_dynamic_partitions(spark, tmp_path):
    path = str(tmp_path / "store")
    first = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (2, dt.date(2024, 1, 2))], "v int, Date date")
    parquet_sink(first, path, partition_by=["Date"], dynamic=True)
    parquet_sink(spark.createDataFrame([(3, dt.date(2024, 1, 2))], "v int, Date date"), path, partition_by=["Date"], dynamic=True)
    got = sorted((r["v"], r["Date"]) for r in spark.read.parquet(path).collect())
    assert got == [(1, dt.date(2024, 1, 1)), (3, dt.date(2024, 1, 2))]


def test_keyed_path_rejects_other_formats():
    assert keyed_path("out/report_", dt.date(2024, 1, 2), "%Y%m%d", "csv") == "out/report_20240102.csv"
    with pytest.raises(ValueError):
        keyed_path("out/report_", dt.date(2024, 1, 2), "%Y%m%d", "json")


def test_ledger_append_creates_and_keeps_rows(spark, tmp_path):
    path = str(tmp_path / "ledger")
    assert read_ledger(spark, path) is None
    stamp = dt.datetime(2025, 1, 1, 6, 0, 0)
    record_dates(spark, path, [dt.date(2024, 9, 4)], stamp)
    record_dates(spark, path, [dt.date(2024, 9, 4), dt.date(2024, 9, 5)], stamp)
    rows = sorted(map(tuple, read_ledger(spark, path).collect()))
    assert rows == [
        ("2024-09-04", "2025-01-01 06:00:00"),
        ("2024-09-04", "2025-01-01 06:00:00"),
        ("2024-09-05", "2025-01-01 06:00:00"),
    ]
    assert read_ledger(spark, path).where(F.col("source_date").isNull()).count() == 0
