"""Day-by-day runs that also revise earlier days when later folders bring bars for them.

A bar counts towards its own Date whichever folder holds it: the last hour's bars
may sit in the next morning's file. So a run keeps, for every date folder it reads,
what the folder contributes to each instrument and Date (first and last bar, lowest
and highest price, volume). It then rebuilds the report from the earliest Date that
its folders touch, with the contributions of all folders read so far; reading a
folder again replaces its contribution.

Previous closes come from snapshots of every instrument's latest close up to some
Date, so a run reads the contributions of a few days, not the whole history. A
snapshot holds as long as no later run changes a Date that it covers.

Writes are ordered contributions -> snapshot -> report -> ledger. A run that fails
leaves its days pending, and the rerun reads the same folders and replaces the same
Dates. Delivered files are expected to stay: a folder only gains files.
"""

import datetime as dt
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barledger.operators.clean import drop_incomplete, select_source
from barledger.operators.daily import combined_parts, partial_days, start_prices
from barledger.plans.incremental import RunOutcome, Stores, named_for_store, plan_dates, report_rows
from barledger.sources import fs
from barledger.sources.claims import LEASE, Claims
from barledger.sources.csv import date_folders_glob, scan_dates
from barledger.sources.ledger import record_dates
from barledger.sources.sinks import parquet_sink
from barledger.sources.store import read_report_store, write_dates, write_empty_dates

DAY = dt.timedelta(days=1)
#: A new snapshot is written once a run reads contributions of this many settled days.
SNAPSHOT_DAYS = 7

_BAR = "struct<Time: string, StartPrice: double>"
_CONTRIBUTIONS = (
    f"ISIN string, first_bar {_BAR}, last_bar {_BAR}, minimum_price double, "
    "maximum_price double, daily_traded_volume bigint, Date date, folder date"
)
_CLOSES = "ISIN string, Date date, closing_price double"


class Snapshot(NamedTuple):
    """Latest closes of all instruments up to and including ``through``."""

    number: int
    through: dt.date
    path: str


def contributions_path(stores: Stores) -> str:
    return stores.daily.rstrip("/") + "_by_folder"


def _snapshots(spark: SparkSession, stores: Stores) -> list[Snapshot]:
    """Complete snapshots that still hold, oldest first."""
    root = stores.closes.rstrip("/") + "_through"
    valid: list[Snapshot] = []
    for path in sorted(fs.parents_of(spark, f"{root}/*/_SUCCESS")):
        number, through = path.rsplit("/", 1)[1].split("_")
        new = Snapshot(int(number), dt.date.fromisoformat(through), path)
        # A later snapshot that ends earlier was written because the days after it changed.
        valid = [s for s in valid if s.through <= new.through] + [new]
    return valid


def _write_snapshot(spark: SparkSession, stores: Stores, closes: DataFrame, through: dt.date) -> Snapshot:
    """Write the latest of ``closes`` (ISIN, Date, closing_price) per instrument."""
    root = stores.closes.rstrip("/") + "_through"
    number = 1 + max((int(name.split("_")[0]) for name in fs.list_names(spark, root)), default=0)
    path = f"{root}/{number:08d}_{through.isoformat()}"
    latest = closes.groupBy("ISIN").agg(
        F.max("Date").alias("Date"), F.max_by("closing_price", F.struct("Date", "computed")).alias("closing_price")
    )
    latest.coalesce(1).write.parquet(path)
    return Snapshot(number, through, path)


def _first_snapshot(spark: SparkSession, stores: Stores, resume: dt.date) -> Snapshot:
    """Closes that were stored before the first run's resume date.

    The look-back day is computed from its bars too, which win over a stored close
    of that day; so the snapshot ends before it.
    """
    report = read_report_store(spark, stores.report, stores.targets)
    if report is None:
        closes = spark.createDataFrame([], _CLOSES)
    else:
        closes = report.where(F.col("Date") < F.lit(resume)).select(
            "ISIN", "Date", F.col("closing_price_eur").alias("closing_price")
        )
    return _write_snapshot(spark, stores, closes.withColumn("computed", F.lit(False)), resume - 2 * DAY)


def _keep_contributions(
    spark: SparkSession, stores: Stores, days: Sequence[dt.date], since: dt.date
) -> dt.date | None:
    """Store what the folders of ``days`` hold on Dates from ``since`` on; returns the earliest such Date."""
    if not fs.glob_matches(spark, date_folders_glob(stores.source_root, days, stores.suffix)):
        return None
    bars = scan_dates(
        spark, stores.source_root, days, sep=stores.sep, suffix=stores.suffix, schema=stores.file_schema
    ).withColumn("folder", F.regexp_extract("source_path", r"(\d{4}-\d{2}-\d{2})/[^/]*$", 1).cast("date"))
    if stores.columns:
        bars = select_source(bars, {**stores.columns, "folder": "folder"})
    seen = Observation()
    parts = partial_days(drop_incomplete(bars).where(F.col("Date") >= F.lit(since)), "folder").observe(
        seen, F.min("Date").alias("first")
    )
    parquet_sink(parts, contributions_path(stores), partition_by=["Date", "folder"], dynamic=True)
    return seen.get.get("first")


def _daily(spark: SparkSession, stores: Stores, days: Sequence[dt.date]) -> DataFrame:
    """Unrounded daily values of ``days`` over all folders read so far."""
    root = contributions_path(stores)
    parts = spark.read.schema(_CONTRIBUTIONS).option("basePath", root).parquet(*[f"{root}/Date={d}" for d in days])
    return start_prices(parts.groupBy("ISIN", "Date").agg(*[a.alias(c) for c, a in combined_parts().items()]))


def _snapshots_for(spark: SparkSession, stores: Stores, resume: dt.date) -> list[Snapshot]:
    snapshots = _snapshots(spark, stores)
    if not snapshots or resume < snapshots[0].through + 2 * DAY:
        snapshots = [_first_snapshot(spark, stores, resume)]
    return snapshots


def _rebuild(spark: SparkSession, stores: Stores, touched: dt.date | None, recorded: Sequence[dt.date]) -> None:
    """Rebuild the report from ``touched`` on, and empty those of ``recorded`` that have no bars."""
    with_bars = {
        dt.date.fromisoformat(name.removeprefix("Date="))
        for name in fs.list_names(spark, contributions_path(stores))
        if name.startswith("Date=")
    }
    if touched is not None:
        snapshots = _snapshots(spark, stores)
        since = snapshots[0].through + DAY
        base = max((s for s in snapshots if s.through < touched), key=lambda s: (s.through, s.number))
        seeds = spark.read.schema(_CLOSES).parquet(base.path)
        daily = _daily(spark, stores, sorted(d for d in with_bars if d > base.through))
        settled = touched - DAY
        if base is not snapshots[-1] or settled - base.through >= SNAPSHOT_DAYS * DAY:
            closes = daily.where(F.col("Date") <= F.lit(settled)).select(*seeds.columns, F.lit(True).alias("computed"))
            _write_snapshot(spark, stores, closes.unionByName(seeds.withColumn("computed", F.lit(False))), settled)
        report = report_rows(daily, seeds).where(F.col("Date") >= F.lit(max(touched, since + DAY)))
        write_dates(report, stores.report, stores.targets)
    date_column = (stores.targets or {}).get("Date", "Date")
    emptied = [
        d for d in recorded if d not in with_bars and fs.exists(spark, f"{stores.report}/{date_column}={d.isoformat()}")
    ]
    if emptied:
        stored = read_report_store(spark, stores.report, stores.targets)
        write_empty_dates(named_for_store(stored, stores.targets), stores.report, emptied, date_column)


def run_revising(spark: SparkSession, stores: Stores, first, end, run_stamp: dt.datetime) -> RunOutcome:
    """One run from ``first`` through ``end`` that also revises earlier computed days.

    Reads the folders of the look-back day through ``end`` and rebuilds every report
    Date from the earliest one they touch; changes against a revised close follow.
    Dates before the first run's resume date stay as stored. Pending days without
    bars are emptied and recorded. Use stores that only such runs write.
    """
    outcome = plan_dates(spark, stores, first, end)
    if outcome.resume_date is None:
        return outcome
    since = _snapshots_for(spark, stores, outcome.resume_date)[0].through + DAY
    touched = _keep_contributions(spark, stores, outcome.dates, since)
    recorded = [d for d in outcome.dates if d >= outcome.resume_date]
    _rebuild(spark, stores, touched, recorded)
    record_dates(spark, stores.ledger, recorded, run_stamp, stores.sep)
    outcome.recorded = recorded
    return outcome


def run_beside_others(
    spark: SparkSession, stores: Stores, first, end, run_stamp: dt.datetime, lease: dt.timedelta = LEASE
) -> RunOutcome:
    """:func:`run_revising` for runs that may work at the same time on the same stores.

    A run claims the pending days that no other has, reads their folders beside the
    other runs, and takes turns with them for the report and the ledger. Whichever
    run rebuilds last sees the bars of all, so changes between days of different runs
    are right. Days claimed by a run that died are free again after ``lease``.
    """
    claims = Claims(spark, stores.ledger.rstrip("/") + "_claims", lease)
    with claims.turn():
        outcome = plan_dates(spark, stores, first, end)
        if outcome.resume_date is None:
            return outcome
        since = _snapshots_for(spark, stores, outcome.resume_date)[0].through + DAY
        # What the folders of finished days hold is stored, also where an earlier day is still open.
        done = set(fs.list_names(spark, f"{claims.root}/done"))
        free = claims.take(d.isoformat() for d in outcome.dates if d.isoformat() not in done)
        outcome.dates = [dt.date.fromisoformat(d) for d in free]
    touched = _keep_contributions(spark, stores, outcome.dates, since) if outcome.dates else None
    with claims.turn():
        recorded = [d for d in outcome.dates if d >= outcome.resume_date]
        _rebuild(spark, stores, touched, recorded)
        if recorded:
            record_dates(spark, stores.ledger, recorded, run_stamp, stores.sep)
        for day in outcome.dates:
            fs.touch(spark, f"{claims.root}/done/{day.isoformat()}")
            claims.drop(day.isoformat())
    outcome.recorded = recorded
    return outcome


def run_catch_up(
    spark: SparkSession, stores: Stores, first, end_dates: Sequence[dt.date], stamp_of: Callable[[dt.date], dt.datetime]
) -> list[RunOutcome]:
    """Run once per end date, in order, each on the state that the run before left.

    The result equals that of one run through the last end date. State lives in the
    stores, so no lineage builds up from one run to the next.
    """
    return [run_revising(spark, stores, first, end, stamp_of(end)) for end in end_dates]
