"""Ledger and calendar operators on hand-made ledgers (days of March 2022)."""

import datetime as dt

import pytest

from barledger.operators import calendar
from barledger.schema import LEDGER_SCHEMA


def _march(day: int) -> dt.date:
    return dt.date(2022, 3, day)


def _processed(spark, days):
    ledger = spark.createDataFrame([(_march(d).isoformat(), "2022-03-20 06:00:00") for d in days], LEDGER_SCHEMA)
    return calendar.processed_dates(ledger)


CASES = [
    # first day, ledger days (None: no ledger), resume day, days to read
    (12, None, 12, [11, 12, 13, 14, 15]),
    (12, [], 12, [11, 12, 13, 14, 15]),
    (12, [12, 13], 14, [13, 14, 15]),
    (12, [12, 14, 15], 13, [12, 13, 14, 15]),
    (12, [1, 12, 12, 13, 14, 20], 15, [14, 15]),
    (12, [12, 13, 14, 15], None, []),
    (20, [12], None, []),
]


@pytest.mark.parametrize("first, ledger, resume, days", CASES)
def test_pending_dates(spark, first, ledger, resume, days):
    processed = None if ledger is None else _processed(spark, ledger)
    rows = calendar.pending_dates(spark, processed, _march(first), _march(15)).orderBy("source_date").collect()
    assert [r["source_date"] for r in rows] == [_march(d) for d in days]
    assert {r["resume_date"] for r in rows} == ({_march(resume)} if resume else set())
    one = calendar.resume_date(spark, processed, _march(first), _march(15)).collect()
    if resume is None:
        assert one == []
    else:
        assert [tuple(one[0])] == [(_march(resume), _march(resume - 1))]


def test_calendar_per_instrument(spark):
    # (first day, days by instrument) with the days that are missing through 15 March.
    days = {
        "A": ([12, 13], [14, 15]),
        "B": ([12, 12, 14, 15], [13]),
        "C": ([13, 15], [12, 14]),
        "D": ([12, 13, 14, 15], []),
        "E": ([1, 20], [12, 13, 14, 15]),
        "F": ([None], [12, 13, 14, 15]),
        None: ([15], [12, 13, 14]),
    }
    rows = [(k, d and _march(d)) for k, (present, _) in days.items() for d in present]
    processed = spark.createDataFrame(rows, "ISIN string, source_date date")
    args = (spark, processed, _march(12), _march(15), ["ISIN"])
    missing = calendar.missing_dates(*args).collect()
    assert sorted((str(r["ISIN"]), r["source_date"].day) for r in missing) == sorted(
        (str(k), d) for k, (_, gaps) in days.items() for d in gaps
    )
    resume = {r["ISIN"]: (r["resume_date"].day, r["lookback_date"].day) for r in calendar.resume_date(*args).collect()}
    assert resume == {k: (gaps[0], gaps[0] - 1) for k, (_, gaps) in days.items() if gaps}
    pending = calendar.pending_dates(*args).collect()
    assert sorted((str(r["ISIN"]), r["source_date"].day, r["resume_date"].day) for r in pending) == sorted(
        (str(k), d, gaps[0]) for k, (_, gaps) in days.items() if gaps for d in range(gaps[0] - 1, 16)
    )
    assert calendar.pending_dates(spark, processed, _march(16), _march(15), ["ISIN"]).count() == 0
    assert calendar.pending_dates(spark, processed.where("false"), _march(12), _march(15), ["ISIN"]).count() == 0


def test_keyed_days_equal_keyless_ones_for_one_key(spark):
    for first, ledger, _, _ in CASES:
        if ledger:
            keyed = _processed(spark, ledger).selectExpr("'x' as ISIN", "source_date")
            rows = [
                {tuple(r)[-2:] for r in calendar.pending_dates(spark, p, _march(first), _march(15), keys).collect()}
                for p, keys in ((keyed, ["ISIN"]), (_processed(spark, ledger), []))
            ]
            assert rows[0] == rows[1]


def test_bad_ledger_date_fails(spark):
    ledger = spark.createDataFrame([("2022-3-05", "2022-03-20")], LEDGER_SCHEMA)
    with pytest.raises(Exception, match="not a date"):
        calendar.processed_dates(ledger).collect()


def test_ledger_compact_parses_date_only_stamps(spark):
    ledger = spark.createDataFrame(
        [("2022-03-05", "2022-03-06"), ("2022-03-05", "2022-03-07 10:00:00"), ("2022-03-05", "2022-03-06")],
        LEDGER_SCHEMA,
    )
    row = calendar.ledger_compact(ledger).collect()[0]
    assert row["entries"] == 3
    assert row["first_processed_at"] == dt.datetime(2022, 3, 6, 0, 0)
    assert row["last_processed_at"] == dt.datetime(2022, 3, 7, 10, 0)


def test_shift_dates_uses_default_for_null(spark):
    df = spark.createDataFrame([("2022-03-01",), (None,)], "source_date string")
    got = [tuple(r) for r in calendar.shift_dates(df, "source_date", "yyyy-MM-dd", 1, "2024-12-31").collect()]
    assert got == [("2022-03-01", "2022-02-28"), (None, "2024-12-30")]


def test_instrument_gaps_skip_weekends(spark):
    from tests.helpers import bars_frame

    # Made-up bars: Friday 11th and Tuesday 15th; Monday 14th is a gap.
    bars = bars_frame(
        spark,
        [("A", "2022-03-11", "08:00", 1.0, 1.0, 1.0, 1, "x"), ("A", "2022-03-15", "08:00", 1.0, 1.0, 1.0, 1, "x")],
    )
    assert [tuple(r) for r in calendar.instrument_gaps(bars).collect()] == [("A", _march(14))]
    assert [tuple(r) for r in calendar.instrument_resume_dates(bars).collect()] == [("A", _march(14), _march(13))]
