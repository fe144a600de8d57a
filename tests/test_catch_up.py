"""Day-by-day runs over made-up bars, some of them filed in a later day's folder."""

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from barledger.plans.catch_up import run_beside_others, run_catch_up
from barledger.plans.incremental import Stores
from barledger.plans.late_files import run_with_late_files
from barledger.schema import SOURCE_COLUMNS
from barledger.sources.claims import Claims
from barledger.sources.ledger import read_ledger, record_dates
from barledger.sources.sinks import csv_sink
from barledger.sources.store import read_report_store
from tests.helpers import D, bars_frame


def _deliver(spark, root, folder, *bars):
    rows = [("A", day, time, price, price, price, 1, "ok") for day, time, price in bars]
    csv_sink(bars_frame(spark, rows).select(*SOURCE_COLUMNS).coalesce(1), os.path.join(root, folder))


def _closes(spark, stores):
    rows = read_report_store(spark, stores.report).collect()
    return {r["Date"].isoformat(): (r["closing_price_eur"], r["daily_traded_volume"], r["change_prev_closing_pct"]) for r in rows}


def _stamp(day):
    return dt.datetime.combine(day, dt.time(23, 0))


@pytest.fixture()
def stores(tmp_path):
    return Stores(*[str(tmp_path / name) for name in ("source", "report", "daily", "ledger")])


def test_bars_in_later_folders_revise_earlier_days(spark, stores):
    root = stores.source_root
    _deliver(spark, root, "2024-01-01", ("2024-01-01", "09:00", 10.0))
    _deliver(spark, root, "2024-01-02", ("2024-01-02", "09:00", 20.0))
    _deliver(spark, root, "2024-01-03", ("2024-01-03", "09:00", 30.0))
    # Eleven days later, a bar of the second day turns up.
    _deliver(spark, root, "2024-01-14", ("2024-01-02", "17:00", 40.0), ("2024-01-14", "09:00", 60.0))
    ends = [D("2024-01-01") + dt.timedelta(days=i) for i in range(15)]
    run_catch_up(spark, stores, ends[0], ends[:13], _stamp)
    assert _closes(spark, stores) == {
        "2024-01-01": (10.0, 1, None),
        "2024-01-02": (20.0, 1, 100.0),
        "2024-01-03": (30.0, 1, 50.0),
    }
    run_catch_up(spark, stores, ends[0], ends[13:], _stamp)
    expected = {
        "2024-01-01": (10.0, 1, None),
        "2024-01-02": (40.0, 2, 300.0),
        "2024-01-03": (30.0, 1, -25.0),
        "2024-01-14": (60.0, 1, 100.0),
    }
    assert _closes(spark, stores) == expected
    assert run_catch_up(spark, stores, ends[0], ends[-1:], _stamp)[0].recorded == []
    assert _closes(spark, stores) == expected
    assert sorted(r["source_date"] for r in read_ledger(spark, stores.ledger).collect()) == [d.isoformat() for d in ends]


def test_late_files_heal_their_days_once(spark, stores):
    root = stores.source_root
    _deliver(spark, root, "2024-01-01", ("2024-01-01", "09:00", 10.0))
    _deliver(spark, root, "2024-01-02", ("2024-01-02", "09:00", 20.0))
    run_catch_up(spark, stores, D("2024-01-01"), [D("2024-01-02")], _stamp)
    _deliver(spark, root, "resend_2024-01-01", ("2024-01-01", "17:00", 16.0))
    names = os.listdir(os.path.join(root, "resend_2024-01-01"))
    late = [(f"resend_2024-01-01/{n}", dt.datetime(2024, 1, 5), D("2024-01-01")) for n in names if n.endswith(".csv")]
    files = spark.createDataFrame(late, "source_path string, landed_at timestamp_ntz, folder_date date")
    run = lambda: run_with_late_files(spark, stores, files, D("2024-01-01"), D("2024-01-02"), dt.datetime(2024, 1, 6))
    assert run().recorded == [D("2024-01-01")]
    assert _closes(spark, stores) == {"2024-01-01": (16.0, 2, None), "2024-01-02": (20.0, 1, 100.0)}
    assert run().recorded == []


def test_runs_at_the_same_time_share_the_days(spark, stores):
    root = stores.source_root
    _deliver(spark, root, "2024-01-01", ("2024-01-01", "09:00", 10.0))
    _deliver(spark, root, "2024-01-02", ("2024-01-02", "09:00", 20.0))
    _deliver(spark, root, "2024-01-03", ("2024-01-03", "09:00", 30.0), ("2024-01-02", "17:00", 40.0))
    _deliver(spark, root, "2024-01-04", ("2024-01-04", "09:00", 60.0), ("2024-01-01", "17:00", 16.0))
    # The 3rd was recorded before such runs began, and a run that died left its claim on the 2nd.
    record_dates(spark, stores.ledger, [D("2024-01-03")], _stamp(D("2024-01-03")))
    Claims(spark, stores.ledger + "_claims").take(["2024-01-02"])
    ends = [D("2024-01-03"), D("2024-01-04")]
    with ThreadPoolExecutor(2) as pool:
        done = list(pool.map(lambda end: run_beside_others(spark, stores, D("2024-01-01"), end, _stamp(end)).recorded, ends))
    assert sorted(sum(done, [])) == [D("2024-01-01"), D("2024-01-03"), D("2024-01-04")]
    assert run_beside_others(spark, stores, D("2024-01-01"), ends[1], _stamp(ends[1])).recorded == []
    later = run_beside_others(spark, stores, D("2024-01-01"), ends[1], _stamp(ends[1]), lease=dt.timedelta(0))
    assert later.recorded == [D("2024-01-02")]
    assert _closes(spark, stores) == {
        "2024-01-01": (16.0, 2, None),
        "2024-01-02": (40.0, 2, 150.0),
        "2024-01-03": (30.0, 1, -25.0),
        "2024-01-04": (60.0, 1, 100.0),
    }
    days = [r["source_date"] for r in read_ledger(spark, stores.ledger).collect()]
    assert sorted(days) == ["2024-01-01", "2024-01-02", "2024-01-03", "2024-01-03", "2024-01-04"]
