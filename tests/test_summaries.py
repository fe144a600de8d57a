"""Period quantiles from day summaries, and merged store files."""

import datetime as dt
import os
import random

import pytest
from barledger.plans import compaction
from barledger.plans.compaction import compact_stores
from barledger.plans.incremental import Stores
from barledger.schema import STORED_REPORT_SCHEMA
from barledger.sources.ledger import read_ledger, record_dates
from barledger.sources.store import read_report_store
from tests.helpers import D


def test_compaction_survives_a_stop(spark, tmp_path, monkeypatch):
    stores = Stores(*[str(tmp_path / name) for name in ("source", "report", "daily", "ledger")])
    assert compact_stores(spark, stores).count() == 0
    row = lambda isin, day: (isin, D(day), 1.0, float("nan"), None, float("inf"), 1, None)
    days = ["2024-01-01", "2024-01-01", "2024-01-01", "2024-01-02"]
    for i, day in enumerate(days):
        new = spark.createDataFrame([row(f"I{i}", day)], STORED_REPORT_SCHEMA)
        new.coalesce(1).write.mode("append").partitionBy("Date").parquet(stores.report)
        record_dates(spark, stores.ledger, [D(day)], dt.datetime(2024, 1, 3))
    content = lambda: (sorted(map(str, read_report_store(spark, stores.report).collect())), sorted(map(str, read_ledger(spark, stores.ledger).collect())))
    before = content()
    # The run stops after the report's copy was finished, with the old files of one day gone.
    with monkeypatch.context() as patched:
        patched.setattr(compaction, "_put_in_place", lambda *args: pytest.fail("stopped"))
        with pytest.raises(pytest.fail.Exception):
            compact_stores(spark, stores)
    for name in os.listdir(f"{stores.report}/Date=2024-01-01"):
        os.replace(f"{stores.report}/Date=2024-01-01/{name}", str(tmp_path / name))
    found = sorted(map(tuple, compact_stores(spark, stores).collect()))
    assert found == [("2024-01-01", 3, 1, 1), ("2024-01-02", 1, 1, 1), ("ledger", 4, 4, 1)]
    assert content() == before
    record_dates(spark, stores.ledger, [D("2024-01-04")], dt.datetime(2024, 1, 5))
    assert sorted(map(tuple, compact_stores(spark, stores).collect()))[-1] == ("ledger", 5, 2, 1)
    assert content()[0] == before[0]
