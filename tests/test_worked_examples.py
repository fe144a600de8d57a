"""Operators over the hand-made bars, with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barledger.operators import calendar, clean, daily, periods, profile, quality, report
from tests.helpers import D, bars_frame
from tests.test_daily_report import GOLDEN_BARS

FRI, SAT, MON, TUE = (D(f"2022-03-{d}") for d in (11, 12, 14, 15))


@pytest.fixture(scope="module")
def bars(spark):
    return bars_frame(spark, GOLDEN_BARS)


@pytest.fixture(scope="module")
def rows(bars):
    return daily.daily_report(bars)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_opening_and_closing_price_reach_every_bar(bars):
    clean_bars = clean.drop_incomplete(bars).where("ISIN in ('A', 'C')")
    opened = daily.attach_day_price(clean_bars, "open").select("ISIN", "Date", "StartPrice", "opening_price")
    assert _sorted(opened) == [
        ("A", FRI, 10.0, 10.0),
        ("A", FRI, 11.0, 10.0),
        ("A", MON, 12.0, 12.0),
        ("A", MON, 13.2, 12.0),
        ("A", TUE, 9.9, 9.9),
        ("C", MON, 0.0, 0.0),
        ("C", TUE, 5.0, 5.0),
        ("C", TUE, 6.0, 5.0),
    ]
    closed = daily.attach_day_price(clean_bars, "close").select("ISIN", "Date", "closing_price").distinct()
    assert _sorted(closed) == [("A", FRI, 11.0), ("A", MON, 13.2), ("A", TUE, 9.9), ("C", MON, 0.0), ("C", TUE, 6.0)]


def test_weeks_and_months(bars):
    first, second, month = D("2022-03-07"), MON, D("2022-03-01")
    assert _sorted(periods.weekly_ohlc(bars)) == [
        ("A", first, 10.0, 11.0, 9.5, 11.5, 30, 1),
        ("A", second, 12.0, 9.9, 9.0, 13.5, 130, 2),
        ("B", first, 0.12, 0.12, 0.12, 0.55, 1, 1),
        ("B", second, 1.01, 1.01, 1.01, 1.01, 2, 1),
        ("C", second, 0.0, 6.0, 0.0, 6.0, 12, 2),
    ]
    assert _sorted(periods.monthly_ohlc(bars)) == [
        ("A", month, 10.0, 9.9, 9.0, 13.5, 160, 3),
        ("B", month, 0.12, 1.01, 0.12, 1.01, 3, 2),
        ("C", month, 0.0, 6.0, 0.0, 6.0, 12, 2),
    ]


def test_profiles(bars):
    bounds = profile.session_bounds(bars.where("ISIN = 'A'"))
    assert _sorted(bounds) == [("A", FRI, "08:00", "15:00", 2), ("A", MON, "08:00", "16:00", 2), ("A", TUE, "09:00", "09:00", 1)]
    assert _sorted(profile.instrument_activity(bars.where("ISIN = 'B'"))) == [("B", FRI, TUE, 2, 2, 3, 2)]
    landed = [dt.datetime(2022, 3, d, 18) for d in (11, 15)]
    attributes = profile.instrument_attributes(bars.where("ISIN = 'A'"))
    assert _sorted(attributes) == [("A", "ok", "MADE-UP DESC", "Common stock", "EUR", 1, *landed)]
    assert _sorted(profile.stale_instruments(bars.where(F.col("Date") < TUE), MON)) == [("B", FRI)]


def test_leaders_and_breadth(rows):
    assert _sorted(profile.volume_leaders(rows, top=2)) == [
        (FRI, 1, "A", 30),
        (FRI, 2, "B", 1),
        (MON, 1, "A", 70),
        (MON, 2, "C", 3),
        (TUE, 1, "A", 60),
        (TUE, 2, "C", 9),
    ]
    assert _sorted(profile.market_breadth(rows)) == [
        (FRI, 2, 0, 0, 0, 2, 31),
        (MON, 2, 1, 0, 0, 1, 73),
        (TUE, 3, 1, 1, 0, 1, 71),
    ]


def test_gaps_and_carried_closes(bars, rows):
    assert _sorted(calendar.instrument_gaps(bars)) == [("B", MON)]
    assert _sorted(calendar.instrument_resume_dates(bars)) == [("B", MON, D("2022-03-13"))]
    carried = calendar.forward_filled_closes(rows.where("ISIN = 'B'"), D("2022-03-16"))
    assert _sorted(carried) == [
        ("B", FRI, 0.12, False),
        ("B", MON, 0.12, True),
        ("B", TUE, 1.01, False),
        ("B", D("2022-03-16"), 1.01, True),
    ]


def test_bar_checks(spark, bars):
    # Made-up faults: low above high, and a bar on a Saturday.
    odd = bars_frame(spark, [("X", "2022-03-12", "08:00", 5.0, 4.0, 6.0, 1, "ok")])
    broken = quality.bar_price_sanity(bars.union(odd)).select("ISIN", "rule")
    assert _sorted(broken) == [("C", "non_positive"), ("X", "end_outside"), ("X", "min_above_max"), ("X", "start_outside")]
    assert _sorted(quality.off_calendar_bars(bars.union(odd)).select("ISIN", "Date")) == [("X", SAT)]
    moved = bars.where("ISIN = 'B'").withColumn("source_path", F.lit("resend_2022-03-15/b.csv"))
    assert _sorted(quality.misfiled_bars(moved).select("ISIN", "Date", "folder_date")) == [("B", FRI, TUE)]
    assert _sorted(clean.duplicate_rows(bars.union(odd).union(odd)).select("ISIN", "copies")) == [("X", 2)]


def test_stored_report_operations(rows):
    stored = report.to_stored(rows)
    late = report.filter_from_date(stored, TUE)
    assert _sorted(late.select("ISIN", "Date")) == [("A", TUE), ("B", TUE), ("C", TUE)]
    assert report.project_report(stored).columns == list(report.TARGET_NAMES.values())
    changed = late.withColumn("closing_price_eur", F.when(F.col("ISIN") == "B", 2.0).otherwise(F.col("closing_price_eur")))
    assert _sorted(report.reconcile(rows, changed).select("ISIN", "status").where("ISIN <> 'C'")) == [("A", "same"), ("B", "different")]
