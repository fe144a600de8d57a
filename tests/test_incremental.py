"""Incremental runs over the hand-made bars split into date folders."""

import dataclasses
import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import types as T

from barledger.plans import incremental
from barledger.schema import SOURCE_COLUMNS, SOURCE_SCHEMA
from barledger.sources.ledger import read_ledger
from barledger.sources.sinks import csv_sink
from barledger.sources.store import read_report_store
from tests.helpers import D, bars_frame
from tests.test_daily_report import EXPECTED, GOLDEN_BARS

STAMP = dt.datetime(2022, 3, 16, 6, 0, 0)


@pytest.fixture()
def stores(spark, tmp_path):
    root = str(tmp_path / "source")
    bars = bars_frame(spark, GOLDEN_BARS)
    for day in sorted({r[1] for r in GOLDEN_BARS}):
        csv_sink(bars.where(bars.Date == D(day)).select(*SOURCE_COLUMNS), os.path.join(root, day))
    return incremental.Stores(
        source_root=root,
        report=str(tmp_path / "report"),
        daily=str(tmp_path / "daily"),
        ledger=str(tmp_path / "ledger"),
    )


def _stored(spark, stores):
    rows = read_report_store(spark, stores.report).collect()
    return {(r[0], r[1]): tuple(r[2:]) for r in rows}


def test_two_increments_equal_the_golden_report(spark, stores):
    first = incremental.run_incremental(spark, stores, D("2022-03-11"), D("2022-03-13"), STAMP)
    assert first.resume_date == D("2022-03-11")
    second = incremental.run_incremental(spark, stores, D("2022-03-11"), D("2022-03-15"), STAMP)
    assert second.resume_date == D("2022-03-14")
    assert second.dates == [D("2022-03-13"), D("2022-03-14"), D("2022-03-15")]
    assert _stored(spark, stores) == EXPECTED
    third = incremental.run_incremental(spark, stores, D("2022-03-11"), D("2022-03-15"), STAMP)
    assert third.resume_date is None and third.dates == []
    assert _stored(spark, stores) == EXPECTED
    ledger = sorted(r["source_date"] for r in read_ledger(spark, stores.ledger).collect())
    assert ledger == ["2022-03-11", "2022-03-12", "2022-03-13", "2022-03-14", "2022-03-15"]


class Stop(RuntimeError):
    pass


def _stop(outcome):
    raise Stop()


def test_rerun_after_failure_before_ledger(spark, stores):
    with pytest.raises(Stop):
        incremental.run_incremental(spark, stores, D("2022-03-11"), D("2022-03-15"), STAMP, on_report_written=_stop)
    assert read_ledger(spark, stores.ledger) is None
    again = incremental.run_incremental(spark, stores, D("2022-03-11"), D("2022-03-15"), STAMP)
    assert again.resume_date == D("2022-03-11")
    assert _stored(spark, stores) == EXPECTED
    assert read_report_store(spark, stores.report).count() == len(EXPECTED)


def test_backfill_replaces_only_listed_dates(spark, stores):
    incremental.run_incremental(spark, stores, D("2022-03-11"), D("2022-03-15"), STAMP)
    incremental.backfill(spark, stores, [D("2022-03-14")], STAMP)
    assert _stored(spark, stores) == EXPECTED
    ledger = [r["source_date"] for r in read_ledger(spark, stores.ledger).collect()]
    assert ledger.count("2022-03-14") == 2


def test_upsert_is_idempotent(spark, stores):
    incremental.run_incremental(spark, stores, D("2022-03-11"), D("2022-03-15"), STAMP)
    new = read_report_store(spark, stores.report).where("ISIN = 'A'")
    new = spark.createDataFrame(new.collect(), new.schema)
    incremental.upsert(spark, new, stores)
    incremental.upsert(spark, new, stores)
    assert _stored(spark, stores) == EXPECTED


def test_seeds_prefer_latest_date_then_unrounded(spark, stores):
    incremental.run_incremental(spark, stores, D("2022-03-11"), D("2022-03-15"), STAMP)
    got = sorted(map(tuple, incremental.previous_close_seeds(spark, stores, D("2022-03-15")).collect()))
    # The daily store keeps B's unrounded 0.125 (the report holds 0.12).
    assert got == [("A", D("2022-03-14"), 13.2), ("B", D("2022-03-11"), 0.125), ("C", D("2022-03-14"), 0.0)]


def test_last_close_table_follows_the_stores(spark, stores):
    from barledger.plans import last_close

    incremental.run_incremental(spark, stores, D("2022-03-11"), D("2022-03-13"), STAMP)
    assert last_close.usable(spark, stores.closes)
    table = {r["ISIN"]: (r["Date"], r["close"], r["rank"]) for r in last_close.read(spark, stores.closes).collect()}
    assert table == {"A": (D("2022-03-11"), 11.0, 2), "B": (D("2022-03-11"), 0.125, 2)}
    # An upsert into the report marks the table for a rebuild.
    rows = read_report_store(spark, stores.report).where("ISIN = 'A'")
    incremental.upsert(spark, spark.createDataFrame(rows.collect(), rows.schema), stores)
    assert not last_close.usable(spark, stores.closes)
    incremental.run_incremental(spark, stores, D("2022-03-11"), D("2022-03-15"), STAMP)
    assert last_close.usable(spark, stores.closes)
    assert _stored(spark, stores) == EXPECTED
    got = sorted(map(tuple, last_close.read(spark, stores.closes).collect()))
    assert got == [("A", D("2022-03-15"), 9.9, 2), ("B", D("2022-03-15"), 1.015, 2), ("C", D("2022-03-15"), 6.0, 2)]


def test_forward_run_reads_no_stored_history(spark, stores, monkeypatch):
    incremental.run_incremental(spark, stores, D("2022-03-11"), D("2022-03-13"), STAMP)

    def no_history(*args, **kwargs):
        raise AssertionError("the stored history was read")

    monkeypatch.setattr(incremental, "_stored_closes", no_history)
    incremental.run_incremental(spark, stores, D("2022-03-11"), D("2022-03-15"), STAMP)
    assert _stored(spark, stores) == EXPECTED


def test_bar_dated_far_ahead_leaves_later_runs_fast(spark, stores, monkeypatch):
    # Made-up slip: a bar of 11 March dated 2099, and one dated the 15th.
    ahead = [("A", "2099-01-01", "09:00", 50.0, 50.0, 50.0, 1, "X"), ("B", "2022-03-15", "08:00", 2.0, 2.0, 2.0, 1, "X")]
    csv_sink(bars_frame(spark, ahead).select(*SOURCE_COLUMNS), os.path.join(stores.source_root, "slip_2022-03-11"))
    incremental.run_incremental(spark, stores, D("2022-03-11"), D("2022-03-13"), STAMP)
    monkeypatch.setattr(incremental, "_stored_closes", lambda *args: pytest.fail("the stored history was read"))
    incremental.run_incremental(spark, stores, D("2022-03-11"), D("2022-03-14"), STAMP)
    incremental.run_incremental(spark, stores, D("2022-03-11"), D("2022-03-15"), STAMP)
    stored = _stored(spark, stores)
    assert stored.pop(("A", D("2099-01-01")))[1] == 50.0
    assert stored == EXPECTED
    closes = {r["ISIN"]: r["Date"] for r in incremental.previous_close_seeds(spark, stores, D("2099-12-31")).collect()}
    assert closes == {"A": D("2099-01-01"), "B": D("2022-03-15"), "C": D("2022-03-15")}


def test_upsert_reaches_the_daily_store(spark, stores):
    from pyspark.sql import functions as F

    incremental.run_incremental(spark, stores, D("2022-03-11"), D("2022-03-14"), STAMP)
    changed = read_report_store(spark, stores.report).where("ISIN = 'A' AND Date = DATE'2022-03-14'")
    changed = changed.withColumn("closing_price_eur", F.lit(9.9))
    changed = spark.createDataFrame(changed.collect(), changed.schema)
    incremental.upsert(spark, changed, stores)
    seeds = {r["ISIN"]: r["closing_price"] for r in incremental.previous_close_seeds(spark, stores, D("2022-03-15")).collect()}
    assert seeds["A"] == 9.9
    # The next run recomputes its look-back day (the 14th) from the bars,
    # and a freshly computed close wins over stored ones.
    incremental.run_incremental(spark, stores, D("2022-03-11"), D("2022-03-15"), STAMP)
    assert _stored(spark, stores)[("A", D("2022-03-15"))][-1] == -25.0


def _without_bars(stores, tmp_path, day):
    """The same feed after the bars of one day were withdrawn."""
    root = str(tmp_path / "withdrawn")
    shutil.copytree(stores.source_root, root, ignore=lambda folder, names: [n for n in names if n == day])
    return dataclasses.replace(stores, source_root=root)


def test_backfill_and_rerun_empty_dates_without_bars(spark, stores, tmp_path):
    incremental.run_incremental(spark, stores, D("2022-03-11"), D("2022-03-15"), STAMP)
    left = _without_bars(stores, tmp_path, "2022-03-15")
    incremental.backfill(spark, left, [D("2022-03-15")], STAMP)
    kept = {k: v for k, v in EXPECTED.items() if k[1] != D("2022-03-15")}
    assert _stored(spark, stores) == kept
    closes = {r["ISIN"]: r["Date"] for r in incremental.previous_close_seeds(spark, stores, D("2022-03-31")).collect()}
    assert max(closes.values()) == D("2022-03-14")
    # A run that covers the day again brings its rows back, another takes them away.
    again = dataclasses.replace(stores, ledger=str(tmp_path / "ledger2"))
    incremental.run_incremental(spark, again, D("2022-03-11"), D("2022-03-15"), STAMP)
    assert _stored(spark, stores) == EXPECTED
    again = dataclasses.replace(left, ledger=str(tmp_path / "ledger3"))
    incremental.run_incremental(spark, again, D("2022-03-15"), D("2022-03-15"), STAMP)
    assert _stored(spark, stores) == kept


def test_feed_with_its_own_names_and_delimiter(spark, stores, tmp_path):
    headers = {"ISIN": "instrument", "Date": "day", "Time": "minute", "StartPrice": "first",
               "MinPrice": "low", "MaxPrice": "high", "TradedVolume": "units"}
    targets = {"ISIN": "isin", "Date": "trade_date", "closing_price_eur": "close_eur"}
    schema = T.StructType([T.StructField(headers.get(f.name, f.name), f.dataType) for f in SOURCE_SCHEMA.fields])
    root = str(tmp_path / "feed")
    bars = bars_frame(spark, [("A", "2022-03-11", "09:00", 1.5, 2.0, 1.0, 10, None), ("A", "2022-03-14", "09:00", 3.0, 3.0, 3.0, 5, "AAA")])
    for day in ("2022-03-11", "2022-03-14"):
        rows = bars.where(bars.Date == D(day)).select(*SOURCE_COLUMNS).toDF(*schema.names)
        rows.write.option("header", True).option("sep", ";").csv(os.path.join(root, day))
    feed = dataclasses.replace(stores, source_root=root, sep=";", file_schema=schema, columns={v: k for k, v in headers.items()}, targets=targets)
    incremental.run_incremental(spark, feed, D("2022-03-11"), D("2022-03-11"), STAMP)
    incremental.run_incremental(spark, feed, D("2022-03-11"), D("2022-03-14"), STAMP)
    stored = spark.read.parquet(feed.report).select("isin", "trade_date", "close_eur", "change_prev_closing_pct")
    # The first bar lacks a Mnemonic, which this feed does not need.
    assert sorted(map(tuple, stored.collect())) == [("A", D("2022-03-11"), 1.5, None), ("A", D("2022-03-14"), 3.0, 100.0)]
    lines = [r[0] for r in spark.read.text(feed.ledger).collect()]
    assert "2022-03-11;2022-03-16 06:00:00" in lines
