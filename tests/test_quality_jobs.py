"""Jobs that split or rewrite bar tables keep every row accounted for."""

import os

from barledger import jobs
from barledger.operators.clean import duplicate_rows
from barledger.plans import quality


def test_quarantine_split_adds_up(spark, data_dir, tmp_path):
    tables = os.path.join(data_dir, "odd")
    bars = spark.read.parquet(os.path.join(tables, "bars.parquet"))
    out = str(tmp_path / "split")
    quality.quarantine_split(bars, out)
    clean = quality.read_clean(spark, out)
    held = quality.read_quarantine(spark, out)
    assert clean.count() + held.count() == bars.count()
    assert clean.columns == bars.columns
    assert held.where("missing_columns IS NULL").count() == 0
    assert sorted(map(tuple, clean.collect()), key=str) == sorted(
        map(tuple, jobs.drop_incomplete(spark, tables).collect()), key=str
    )


def test_deduplicated_bars_are_written_and_distinct(spark, data_dir, tmp_path):
    tables = os.path.join(data_dir, "odd")
    out = str(tmp_path / "dedup")
    df = jobs.deduplicated_bars(spark, tables, out_dir=out)
    assert os.path.exists(out)
    key = [c for c in df.columns if c not in ("source_path", "landed_at")]
    assert df.count() == df.select(*key).distinct().count()


def test_cross_file_pairs_from_sets_of_three(spark):
    import datetime as dt

    from barledger.operators.quality import cross_file_duplicates
    from barledger.schema import BAR_SCHEMA

    def bar(time, path, price=1.0):
        # Made-up bar rows.
        return ("DE0001", "A", "B", "ETF", "EUR", 1, dt.date(2024, 9, 2), time, price, price, price, float("nan"), 1, 1,
                path, dt.datetime(2024, 9, 2, 18, 0))

    rows = [
        bar("08:00", "a.csv"), bar("08:00", "b.csv"), bar("08:00", "c.csv"), bar("08:00", "c.csv"),
        bar("08:01", "a.csv"), bar("08:01", "b.csv"),
        bar("08:02", "a.csv"), bar("08:02", "b.csv", price=2.0),
    ]
    got = sorted(map(tuple, cross_file_duplicates(spark.createDataFrame(rows, BAR_SCHEMA)).collect()))
    assert got == [("a.csv", "b.csv", 2), ("a.csv", "c.csv", 1), ("b.csv", "c.csv", 1)]


def test_file_report_counts_copies_within_and_across_files(spark):
    import datetime as dt

    from barledger.operators.quality import file_quality_report
    from barledger.schema import BAR_SCHEMA

    def bar(time, path, hour, low=1.0, name="A"):
        # Made-up bar rows.
        return ("DE0001", name, "B", "ETF", "EUR", 1, dt.date(2024, 9, 2), time, 1.0, 1.0, low, 1.0, 1, 1,
                path, dt.datetime(2024, 9, 2, hour, 0))

    a, b, c = "2024-09-02/a.csv", "2024-09-02/b.csv", "2024-09-03/c.csv"
    nan = float("nan")
    rows = [
        bar("08:00", b, 9), bar("08:00", b, 9), bar("08:00", a, 9),
        bar("08:01", c, 8, nan), bar("08:01", a, 9, nan), bar("08:02", a, 9, 2.0), bar("08:02", c, 8, 2.0, None),
    ]
    got = sorted(tuple(r)[:1] + tuple(r)[2:] for r in file_quality_report(spark.createDataFrame(rows, BAR_SCHEMA)).collect())
    assert got == [(a, 3, 1, 0, 1, 0, 1), (b, 2, 0, 0, 0, 1, 2), (c, 2, 2, 2, 1, 0, 0)]
    assert file_quality_report(spark.createDataFrame([], BAR_SCHEMA)).count() == 0


def test_copies_with_nan_and_negative_zero_meet(spark):
    rows = spark.createDataFrame(
        [("A", float("nan"), 0.0), ("A", float("nan"), -0.0), ("A", None, 0.0), ("A", None, 0.0), ("B", 1.0, 0.0)],
        "ISIN string, StartPrice double, EndPrice double",
    )
    found = duplicate_rows(rows.repartition(5)).collect()
    assert sorted((str(r["StartPrice"]), r["copies"]) for r in found) == [("None", 2), ("nan", 2)]


def test_quarantine_writes_each_part_in_a_pass_of_its_own(spark, data_dir, tmp_path):
    out = str(tmp_path / "split")
    quality.quarantine_split(spark.read.parquet(os.path.join(data_dir, "sf0.001", "bars.parquet")), out)
    assert all(os.path.exists(f"{out}/status={part}/_SUCCESS") for part in ("clean", "quarantine"))
