"""Files that change under their old names, with made-up bars."""

import os
import shutil

import pytest

from barledger.operators.report import mark_revised
from barledger.plans import replaced_files
from barledger.plans.incremental import Stores
from barledger.plans.replaced_files import run_with_replaced_files
from barledger.sources.store import read_report_store
from tests.helpers import D, write_text

HEADER = "ISIN,Mnemonic,SecurityDesc,SecurityType,Currency,SecurityID,Date,Time,StartPrice,MaxPrice,MinPrice,EndPrice,TradedVolume,NumberOfTrades"


@pytest.fixture()
def stores(tmp_path):
    return Stores(*[str(tmp_path / name) for name in ("source", "report", "daily", "ledger")])


def deliver(stores, path, *bars):
    lines = [f"{isin},M,D,ETF,EUR,1,{day},{time},{p},{p},{p},{p},1,1" for isin, day, time, p in bars]
    write_text(os.path.join(stores.source_root, path), "\n".join([HEADER, *lines]) + "\n")


def report(spark, stores):
    rows = read_report_store(spark, stores.report).collect()
    return {(r["ISIN"], r["Date"].isoformat()): (r["closing_price_eur"], r["daily_traded_volume"], r["change_prev_closing_pct"]) for r in rows}


def test_replaced_new_and_withdrawn_files(spark, stores, monkeypatch):
    deliver(stores, "2024-01-01/a.csv", ("A", "2024-01-01", "09:00", 10.0), ("B", "2024-01-01", "09:00", 5.0))
    deliver(stores, "2024-01-02/a.csv", ("A", "2024-01-02", "09:00", 20.0))
    deliver(stores, "2024-01-02/b.csv", ("A", "2024-01-05", "17:00", 40.0))
    deliver(stores, "2024-01-08/a.csv", ("A", "2024-01-08", "09:00", 50.0), ("B", "2024-01-08", "09:00", 6.0))
    first = run_with_replaced_files(spark, stores)
    assert first == [D("2024-01-01"), D("2024-01-02"), D("2024-01-05"), D("2024-01-08")]
    assert report(spark, stores)["A", "2024-01-08"] == (50.0, 1, 25.0)
    before = read_report_store(spark, stores.report)
    before = spark.createDataFrame(before.collect(), before.schema)

    # The same size, the right date: the row of the 5th goes, the 2nd and the change of the 8th follow.
    deliver(stores, "2024-01-02/b.csv", ("A", "2024-01-02", "17:00", 40.0))
    read = []
    original = replaced_files.read_bar_csv
    monkeypatch.setattr(replaced_files, "read_bar_csv", lambda s, paths, *a, **k: read.extend(paths) or original(s, paths, *a, **k))
    assert run_with_replaced_files(spark, stores) == [D("2024-01-02"), D("2024-01-05")]
    assert [os.path.basename(p) for p in read] == ["2024-01-02"]
    expected = {
        ("A", "2024-01-01"): (10.0, 1, None),
        ("B", "2024-01-01"): (5.0, 1, None),
        ("A", "2024-01-02"): (40.0, 2, 300.0),
        ("A", "2024-01-08"): (50.0, 1, 25.0),
        ("B", "2024-01-08"): (6.0, 1, 20.0),
    }
    assert report(spark, stores) == expected
    revised = mark_revised(read_report_store(spark, stores.report), before).where("revised").collect()
    assert [(r["ISIN"], r["Date"]) for r in revised] == [("A", D("2024-01-02"))]
    assert run_with_replaced_files(spark, stores) == [] and len(read) == 1

    # A withdrawn file takes its bars with it, and a run that stops before it records the files is repeated.
    shutil.move(os.path.join(stores.source_root, "2024-01-01/a.csv"), stores.source_root + "_withdrawn.csv")
    with monkeypatch.context() as patched:
        patched.setattr(replaced_files, "_replace", lambda *args: pytest.fail("stopped"))
        with pytest.raises(pytest.fail.Exception):
            run_with_replaced_files(spark, stores)
    assert report(spark, stores) == expected
    assert D("2024-01-01") in run_with_replaced_files(spark, stores)
    del expected["A", "2024-01-01"], expected["B", "2024-01-01"]
    expected["A", "2024-01-02"] = (40.0, 2, None)
    expected["B", "2024-01-08"] = (6.0, 1, None)
    assert report(spark, stores) == expected
