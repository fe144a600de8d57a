"""Runs that notice files replaced under their old names and correct the stored report.

A ledger of file versions (size and modification time) says which content of every
delivered file the report rests on. A run lists the files, reads those that are new
or differ from their known version, and keeps what each brings to every instrument's
day. Days that a file touched before or touches now are then combined anew from the
stored parts of all files, so no other file is opened again. Later changes that rest
on a corrected close follow.

Parts carry the number of the run that read them; a file's current part is the one
its latest version names. Versions are written last. A run that stops before leaves
its files unread in the ledger, and the next one repeats the work with the same result.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barledger.operators.clean import drop_incomplete, select_source
from barledger.operators.daily import combined_parts, partial_days, start_prices
from barledger.plans import last_close
from barledger.plans.incremental import Stores, named_for_store, report_rows
from barledger.schema import STORED_REPORT_COLUMNS
from barledger.session import RunScratch
from barledger.sources import fs
from barledger.sources.csv import read_bar_csv, relative_path
from barledger.sources.sinks import parquet_sink
from barledger.sources.store import emptied_dates, read_daily_store, read_report_store, write_dates, write_empty_dates

_BAR = "struct<Time: string, StartPrice: double>"
_PARTS = (
    f"ISIN string, source_path string, first_bar {_BAR}, last_bar {_BAR}, minimum_price double, "
    "maximum_price double, daily_traded_volume bigint, run int, Date date"
)
_VERSIONS = "source_path string, size bigint, modified timestamp, gone boolean, run int"


def _paths(stores: Stores) -> tuple[str, str]:
    return stores.daily.rstrip("/") + "_by_file", stores.daily.rstrip("/") + "_file_versions"


def file_versions(spark: SparkSession, root: str, suffix: str = ".csv") -> DataFrame:
    """Size and modification time of every file in the folders under ``root``; contents are not read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", f"*{suffix}").option("recursiveFileLookup", True).load(root)
    return files.select(
        relative_path(root).alias("source_path"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_modification_time").alias("modified"),
    )


def known_versions(spark: SparkSession, stores: Stores) -> DataFrame:
    """The version of every file that the report rests on, with the run that read it."""
    path = _paths(stores)[1]
    if not fs.exists(spark, path):
        return spark.createDataFrame([], _VERSIONS).drop("gone")
    rows = spark.read.schema(_VERSIONS).parquet(path)
    latest = rows.groupBy("source_path").agg(F.max_by(F.struct("size", "modified", "gone", "run"), "run").alias("v"))
    return latest.select("source_path", "v.*").where("not gone").drop("gone")


def changed_files(now: DataFrame, known: DataFrame) -> DataFrame:
    """Files that are new, differ from their known version or are gone (``gone``)."""
    before = known.select("source_path", F.struct("size", "modified").alias("before"))
    current = now.select("source_path", "size", "modified", F.struct("size", "modified").alias("current"))
    return (
        current.join(before, "source_path", "full")
        .where(~F.col("current").eqNullSafe(F.col("before")))
        .select("source_path", "size", "modified", F.col("current").isNull().alias("gone"))
    )


def run_with_replaced_files(spark: SparkSession, stores: Stores) -> list[dt.date]:
    """Bring the stored report in line with the files as they are now; returns the report dates rewritten.

    The report then equals that over all present files; without changed files nothing
    is written. Use stores that only such runs write, since dates without a file's
    part are emptied.
    """
    parts_path, versions_path = _paths(stores)
    with RunScratch(spark, "replaced-files") as scratch:
        known = scratch.materialize(known_versions(spark, stores))
        changed = scratch.materialize(changed_files(file_versions(spark, stores.source_root, stores.suffix), known))
        if changed.isEmpty():
            return []
        run = 1 + max((int(n.removeprefix("run=")) for n in fs.list_names(spark, versions_path) if n.startswith("run=")), default=0)
        _read_parts(spark, stores, changed, run)

        kept = known.join(changed, "source_path", "left_anti").select("source_path", "run")
        present = kept.unionByName(changed.where("not gone").select("source_path", F.lit(run).alias("run")))
        days = _touched_days(spark, parts_path, known.join(changed, "source_path", "left_semi"), run)
        rewritten = []
        if days:
            parts = spark.read.schema(_PARTS).parquet(parts_path).where(F.col("Date").isin(*days))
            parts = parts.join(present, ["source_path", "run"], "left_semi")
            daily = start_prices(parts.groupBy("ISIN", "Date").agg(*[a.alias(c) for c, a in combined_parts().items()]))
            rewritten = _replace(spark, stores, scratch.materialize(daily), days, scratch)
        # Last: until then the files count as unread.
        changed.withColumn("run", F.lit(run)).coalesce(1).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("run").parquet(versions_path)
    return rewritten


def _read_parts(spark: SparkSession, stores: Stores, changed: DataFrame, run: int) -> None:
    """Store what the changed files hold, as parts of ``run``."""
    folder = F.regexp_extract("source_path", "^(.*)/[^/]*$", 1)
    # Date folders; of these only the changed files' rows are kept.
    folders = [r["folder"] for r in changed.where("not gone").select(folder.alias("folder")).distinct().collect()]
    if not folders:
        return
    bars = read_bar_csv(
        spark,
        [f"{stores.source_root.rstrip('/')}/{f}" for f in folders],
        stores.source_root,
        sep=stores.sep,
        schema=stores.file_schema,
        suffix=stores.suffix,
    ).join(changed.select("source_path"), "source_path", "left_semi")
    if stores.columns:
        bars = select_source(bars, {**stores.columns, "source_path": "source_path"})
    parts = partial_days(drop_incomplete(bars), "source_path").withColumn("run", F.lit(run))
    parquet_sink(parts, _paths(stores)[0], partition_by=["run", "Date"], dynamic=True)


def _touched_days(spark: SparkSession, parts_path: str, replaced: DataFrame, run: int) -> list[dt.date]:
    """Days that changed files held before or hold now; calendar days only."""
    if not fs.glob_matches(spark, f"{parts_path}/run=*"):
        return []
    parts = spark.read.schema(_PARTS).parquet(parts_path)
    before = parts.join(replaced.select("source_path", "run"), ["source_path", "run"], "left_semi").select("Date")
    now = parts.where(F.col("run") == run).select("Date")
    return sorted(r["Date"] for r in before.union(now).distinct().collect())


def _replace(spark: SparkSession, stores: Stores, daily: DataFrame, days: list[dt.date], scratch: RunScratch) -> list[dt.date]:
    """Put the values of ``days`` into the daily store, and into the report what follows from them."""
    last_close.mark_pending(spark, stores.closes)
    write_empty_dates(daily, stores.daily, emptied_dates(daily, stores.daily, days))
    write_dates(daily, stores.daily)

    stored_daily = read_daily_store(spark, stores.daily)
    first = F.lit(days[0])
    seeds = last_close.latest(
        stored_daily.where(F.col("Date") < first).select("ISIN", "Date", F.col("closing_price").alias("close"), F.lit(2).alias("rank"))
    ).select("ISIN", "Date", F.col("close").alias("closing_price"))
    report = scratch.materialize(report_rows(stored_daily.where(F.col("Date") >= first), seeds).select(*STORED_REPORT_COLUMNS))
    stored = read_report_store(spark, stores.report, stores.targets)
    if stored is None:
        differing = report
    else:
        stored = stored.where(F.col("Date") >= first)
        differing = report.exceptAll(stored).union(stored.exceptAll(report))
    # Dates whose rows are as before keep their files.
    dates = sorted(r["Date"] for r in differing.select("Date").distinct().collect())
    new = report.where(F.col("Date").isin(*dates))
    date_column = (stores.targets or {}).get("Date", "Date")
    write_empty_dates(
        named_for_store(new, stores.targets), stores.report, emptied_dates(new, stores.report, dates, date_column), date_column
    )
    write_dates(new, stores.report, stores.targets)
    return dates
