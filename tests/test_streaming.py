"""Streaming ingestion takes each landed file once across restarts."""

import datetime as dt
from barledger.streaming import revisions
from barledger.schema import BAR_SCHEMA

HEADER = "ISIN,Mnemonic,SecurityDesc,SecurityType,Currency,SecurityID,Date,Time,StartPrice,MaxPrice,MinPrice,EndPrice,TradedVolume,NumberOfTrades"


def _row(i: int) -> str:
    # Made-up bar line.
    return f"DE000{i},NA,DESC {i},ETF,EUR,{i},2024-09-02,08:{i:02d},1.5,2,1,1.5,{i},1"


def test_report_revisions_follow_landings(spark, tmp_path):
    landing, store = str(tmp_path / "landing"), str(tmp_path / "store")
    at = lambda day, hour: dt.datetime(2024, 9, day, hour)

    def land(name, landed, *bars):
        # Made-up bars (ISIN, day, time, price, volume); a null Mnemonic makes one incomplete.
        rows = [
            (i, m, "B", "ETF", "EUR", 1, dt.date(2024, 9, d), t, p, p, p, p, v, 1, f"{name}.csv", landed)
            for i, m, d, t, p, v in bars
        ]
        spark.createDataFrame(rows, BAR_SCHEMA).coalesce(1).write.parquet(f"{landing}/{name}")

    def run(files=None):
        revisions.start_report_revisions(spark, f"{landing}/*", store, max_files_per_trigger=files).awaitTermination()

    assert revisions.read_revisions(spark, store).count() == 0
    land("a", at(2, 12), ("A", "A", 2, "09:00", 10.0, 5), ("B", None, 2, "09:00", 1.0, 1))
    run()
    # Same price to the cent and no volume: no revision. The file of 11:00 arrives after that of 12:00.
    land("b", at(2, 18), ("A", "A", 2, "10:00", 10.001, 0), ("A", "A", 3, "09:00", 7.0, 1))
    land("c", at(2, 11), ("A", "A", 2, "08:00", 9.0, 2))
    run(1)
    land("d", at(9, 8), ("A", "A", 2, "17:00", 12.0, 1))
    land("e", at(9, 8), ("A", "A", 2, "17:30", 11.0, 1))
    run(1)
    run()
    rows = revisions.read_revisions(spark, store).orderBy("Date", "revision").collect()
    second, third = dt.date(2024, 9, 2), dt.date(2024, 9, 3)
    assert [tuple(r) for r in rows] == [
        ("A", second, 1, at(2, 11), at(2, 12), 9.0, 9.0, 9.0, 9.0, 2),
        ("A", second, 2, at(2, 12), at(9, 8), 9.0, 10.0, 9.0, 10.0, 7),
        ("A", second, 3, at(9, 8), None, 9.0, 11.0, 9.0, 12.0, 9),
        ("A", third, 1, at(2, 18), None, 7.0, 7.0, 7.0, 7.0, 1),
    ]
    then = revisions.read_revisions(spark, store, as_of=at(2, 18)).collect()
    assert {(r["Date"], r["revision"]) for r in then} == {(second, 2), (third, 1)}
