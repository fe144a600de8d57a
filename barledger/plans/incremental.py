"""Incremental daily report runs over a folder of delivered bar files.

A run finds the dates the ledger lacks, reads only those date folders,
rebuilds those report dates in the stored report and then records the dates
in the ledger. Three stores are involved, all given as paths:

* ``report``: the stored report, Parquet partitioned by Date (rounded values).
* ``daily``:  unrounded daily aggregates of the dates runs computed, so the
  next run's first change uses an exact previous close, not a rounded one.
* ``ledger``: the append-only CSV ledger of processed dates.

Writes are ordered daily -> report -> ledger. Each write replaces whole dates,
also those that no longer have bars,
so a run that fails before its ledger write leaves its dates pending and the
rerun overwrites the same dates; a finished run makes a rerun a no-op.
"""

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barledger.operators.calendar import processed_dates
from barledger.operators.clean import drop_incomplete, select_source
from barledger.operators.daily import DAILY_COLUMNS, daily_aggregate, report_from_daily
from barledger.operators.report import to_stored
from barledger.schema import SOURCE_SCHEMA, STORED_REPORT_COLUMNS
from barledger.plans import last_close
from barledger.session import RunScratch
from barledger.sources.csv import scan_dates
from barledger.sources.ledger import read_ledger, record_dates
from barledger.sources.store import (
    emptied_dates,
    read_daily_store,
    read_report_store,
    write_dates,
    write_empty_dates,
)


@dataclass(frozen=True)
class Stores:
    """Locations a run reads and writes, and how its feed names things.

    ``sep`` separates the fields of bar files and ledger. ``file_schema`` lists
    the columns of the bar files. ``columns`` maps those that the report needs to
    the names used here (ISIN, Date, Time, StartPrice, MinPrice, MaxPrice,
    TradedVolume); a bar is then incomplete only if one of these is missing.
    ``targets`` maps report columns to the names they have in the stored report.
    """

    source_root: str
    report: str
    daily: str
    ledger: str
    sep: str = ","
    suffix: str = ".csv"
    last_close: str | None = None
    file_schema: T.StructType = field(default_factory=lambda: SOURCE_SCHEMA)
    columns: Mapping[str, str] | None = None
    targets: Mapping[str, str] | None = None

    @property
    def closes(self) -> str:
        """The per-instrument latest-close table (beside the daily store by default)."""
        return self.last_close or self.daily.rstrip("/") + "_last_close"


@dataclass
class RunOutcome:
    """What a run did: its resume date and the days it read (empty: nothing to do)."""

    resume_date: dt.date | None
    dates: list[dt.date] = field(default_factory=list)
    recorded: list[dt.date] = field(default_factory=list)


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def recorded_days(spark: SparkSession, stores: Stores, first, end) -> set[dt.date]:
    """Days from ``first`` through ``end`` that the ledger records.

    At most one row per calendar day reaches the driver, a size set by the schedule
    and not by the data.
    """
    ledger = read_ledger(spark, stores.ledger, stores.sep)
    if ledger is None:
        return set()
    in_range = F.col("source_date").between(F.lit(_as_date(first)), F.lit(_as_date(end)))
    return {r["source_date"] for r in processed_dates(ledger).where(in_range).collect()}


def plan_dates(spark: SparkSession, stores: Stores, first, end) -> RunOutcome:
    """The resume date and the days the next run must read."""
    first, end = _as_date(first), _as_date(end)
    done = recorded_days(spark, stores, first, end)
    days = [first + dt.timedelta(days=i) for i in range((end - first).days + 1)]
    resume = next((d for d in days if d not in done), None)
    if resume is None:
        return RunOutcome(None, [])
    return RunOutcome(resume, [resume - dt.timedelta(days=1), *[d for d in days if d >= resume]])


def compute_daily(spark: SparkSession, stores: Stores, dates: Sequence[dt.date]) -> DataFrame:
    """Unrounded daily aggregates of clean bars read from the dates' folders."""
    bars = scan_dates(
        spark, stores.source_root, dates, sep=stores.sep, suffix=stores.suffix, schema=stores.file_schema
    )
    if stores.columns:
        bars = select_source(bars, stores.columns)
    return daily_aggregate(drop_incomplete(bars)).select(*DAILY_COLUMNS)


def _stored_closes(spark: SparkSession, stores: Stores, before: dt.date) -> DataFrame | None:
    """Closes dated before ``before`` from the daily store (rank 2) and report store (rank 1)."""
    parts = []
    daily = read_daily_store(spark, stores.daily)
    if daily is not None:
        parts.append(
            daily.where(F.col("Date") < F.lit(before)).select(
                "ISIN", "Date", F.col("closing_price").alias("close"), F.lit(2).alias("rank")
            )
        )
    report = read_report_store(spark, stores.report, stores.targets)
    if report is not None:
        parts.append(
            report.where(F.col("Date") < F.lit(before)).select(
                "ISIN", "Date", F.col("closing_price_eur").alias("close"), F.lit(1).alias("rank")
            )
        )
    if not parts:
        return None
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union


def _history(spark: SparkSession, stores: Stores):
    def read() -> DataFrame:
        closes = _stored_closes(spark, stores, dt.date.max)
        if closes is None:
            return spark.createDataFrame([], last_close.SCHEMA)
        return closes
    return read


def _stored_latest(spark: SparkSession, stores: Stores, before: dt.date) -> tuple[DataFrame | None, bool]:
    """Per ISIN, the latest stored close dated before ``before``.

    From the latest-close table where it can be trusted: an instrument whose
    latest stored row is before ``before`` needs nothing else. Only instruments
    whose latest row lies on or after ``before`` (a rerun or a gap being
    filled) read the stored history. Also says whether the stores are read.
    """
    if not last_close.usable(spark, stores.closes):
        stored = _stored_closes(spark, stores, before)
        return (None if stored is None else last_close.latest(stored)), True
    table = last_close.read(spark, stores.closes)
    last = last_close.through(spark, stores.closes)
    settled = table.where(F.col("Date") < F.lit(before))
    if last is not None and last < before:
        return settled, False
    # Rows after the table's end are ahead of their run; they stand beside the latest close.
    later = table.where(F.col("Date") >= F.lit(before))
    if last is not None:
        later = later.where(F.col("Date") <= F.lit(last))
    later = later.select("ISIN")
    if later.limit(1).count() == 0:
        return settled, False
    stored = _stored_closes(spark, stores, before)
    if stored is None:
        return settled, False
    return settled.unionByName(last_close.latest(stored.join(later, "ISIN", "left_semi"))), True


def previous_close_seeds(
    spark: SparkSession, stores: Stores, before: dt.date, candidates: DataFrame | None = None
) -> DataFrame:
    """Per ISIN, the latest close dated before ``before``.

    Sources in order of preference for the same date: ``candidates``
    (freshly computed, unrounded), the daily store (unrounded) and the
    report store (rounded). The latest date wins; the preference only breaks
    ties. Stored closes come from the latest-close table, so a daily run does
    not scan the stored history.
    """
    return _seeds(spark, stores, before, candidates)[0]


def _seeds(
    spark: SparkSession, stores: Stores, before: dt.date, candidates: DataFrame | None
) -> tuple[DataFrame, bool]:
    parts = []
    if candidates is not None:
        parts.append(candidates.select("ISIN", "Date", F.col("closing_price").alias("close"), F.lit(3).alias("rank")))
    stored, reads_stores = _stored_latest(spark, stores, before)
    if stored is not None:
        parts.append(stored)
    if not parts:
        return spark.createDataFrame([], "ISIN string, Date date, closing_price double"), False
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    seeds = last_close.latest(union).select("ISIN", "Date", F.col("close").alias("closing_price"))
    return seeds, reads_stores


def _written_closes(daily_rows: DataFrame, report: DataFrame) -> DataFrame:
    return daily_rows.select("ISIN", "Date", F.col("closing_price").alias("close"), F.lit(2).alias("rank")).unionByName(
        report.select("ISIN", "Date", F.col("closing_price_eur").alias("close"), F.lit(1).alias("rank"))
    )


def report_rows(daily_rows: DataFrame, seeds: DataFrame) -> DataFrame:
    """Stored-form report rows of ``daily_rows`` with previous closes from ``seeds``.

    The lag runs per ISIN over one row per day; of equal dates, the seed comes first.
    """
    seeded = daily_rows.select(*DAILY_COLUMNS).withColumn("_seed", F.lit(False)).unionByName(
        seeds.select("ISIN", "Date", "closing_price", F.lit(True).alias("_seed")), allowMissingColumns=True
    )
    w = Window.partitionBy("ISIN").orderBy("Date", F.desc("_seed"))
    lagged = seeded.withColumn("previous_closing_price", F.lag("closing_price").over(w)).where(~F.col("_seed"))
    return to_stored(report_from_daily(lagged))


def named_for_store(report: DataFrame, targets: Mapping[str, str] | None) -> DataFrame:
    """``report`` with the stored names of all columns but Date, which partitions the store."""
    targets = targets or {}
    return report.select(*[F.col(c).alias(c if c == "Date" else targets.get(c, c)) for c in report.columns])


def _write_stores(
    spark: SparkSession,
    stores: Stores,
    daily: DataFrame,
    report: DataFrame,
    days: Sequence[dt.date],
    scratch: RunScratch,
    run_end: dt.date | None = None,
) -> None:
    """Replace ``days``, and all other dates with new rows, in both stores and the latest closes.

    ``run_end`` is the last day of a run that moves forward.

    Does nothing when there are no new rows and none to remove.
    """
    date_column = (stores.targets or {}).get("Date", "Date")
    no_daily = emptied_dates(daily, stores.daily, days)
    no_report = emptied_dates(daily, stores.report, days, date_column)
    if not (no_daily or no_report) and daily.isEmpty():
        return
    report = report.select(*STORED_REPORT_COLUMNS)
    trusted = last_close.mark_pending(spark, stores.closes)
    write_empty_dates(daily, stores.daily, no_daily)
    write_dates(daily, stores.daily)
    write_empty_dates(named_for_store(report, stores.targets), stores.report, no_report, date_column)
    write_dates(report, stores.report, stores.targets)
    # Closes of emptied dates may be the latest ones, so the table is built anew.
    trusted = trusted and not (no_daily or no_report)
    last_close.refresh(
        spark, stores.closes, _written_closes(daily, report), days[0], _history(spark, stores), scratch, trusted, run_end
    )


def run_incremental(
    spark: SparkSession,
    stores: Stores,
    first,
    end,
    run_stamp: dt.datetime,
    on_report_written: Callable[[RunOutcome], None] | None = None,
) -> RunOutcome:
    """One incremental run from ``first`` through ``end``.

    1. Resume date R: the earliest day from ``first`` through ``end`` the
       ledger lacks; nothing to do when there is none.
    2. Read every file once from folders of the days R-1 through ``end``.
    3. Aggregate clean bars per ISIN and Date; keep Dates from R-1 on.
    4. Previous close of each ISIN's first row: its computed R-1 close, else
       its latest stored close before R (daily store before report store).
    5. Replace Dates >= R in the daily store and then in the report store;
       stored dates through ``end`` without a bar are emptied.
    6. Record R through ``end`` in the ledger with ``run_stamp``.
    """
    outcome = plan_dates(spark, stores, first, end)
    if outcome.resume_date is None:
        return outcome
    resume = outcome.resume_date
    lookback = resume - dt.timedelta(days=1)
    with RunScratch(spark, "incremental") as scratch:
        # The daily rows feed the daily store, the seeds and the report.
        # Persisting them keeps the CSV scan from running three times; they
        # are one row per instrument and day, and a lost block is recomputed
        # from the delivered files, which do not change.
        computed = (
            compute_daily(spark, stores, outcome.dates)
            .where(F.col("Date") >= F.lit(lookback))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        report = None
        try:
            current = computed.where(F.col("Date") >= F.lit(resume))
            seeds, reads_stores = _seeds(spark, stores, resume, computed.where(F.col("Date") == F.lit(lookback)))
            report = report_rows(current, seeds)
            if reads_stores:
                # Written before the store is touched, so the write never
                # reads the partitions it replaces.
                report = scratch.materialize(report)
            else:
                # Built from the new daily rows and the latest-close table
                # only; the store write cannot feed back into it.
                report = report.persist(StorageLevel.MEMORY_AND_DISK)
            days = [d for d in outcome.dates if d >= resume]
            _write_stores(spark, stores, current, report, days, scratch, run_end=days[-1])
        finally:
            computed.unpersist()
            if report is not None and report.is_cached:
                report.unpersist()
        if on_report_written is not None:
            on_report_written(outcome)
    recorded = [d for d in outcome.dates if d >= resume]
    record_dates(spark, stores.ledger, recorded, run_stamp, stores.sep)
    outcome.recorded = recorded
    return outcome


def backfill(spark: SparkSession, stores: Stores, dates: Sequence, run_stamp: dt.datetime) -> list[dt.date]:
    """Recompute an explicit list of dates and replace just those dates.

    Reads every file once from folders of the listed dates and keeps computed
    rows on those dates. A computed row's previous close is the latest
    earlier row of the result: computed rows unrounded, stored rows as stored
    (the daily store's unrounded close preferred where it has the date).
    Records the listed dates in the ledger.
    """
    days = sorted({_as_date(d) for d in dates})
    if not days:
        return []
    listed = [F.lit(d) for d in days]
    with RunScratch(spark, "backfill") as scratch:
        computed = scratch.materialize(compute_daily(spark, stores, days).where(F.col("Date").isin(*listed)))
        replace_dates(spark, stores, days, computed, scratch)
    record_dates(spark, stores.ledger, days, run_stamp, stores.sep)
    return days


def replace_dates(spark: SparkSession, stores: Stores, days, computed: DataFrame, scratch: RunScratch) -> None:
    """Replace ``days`` in the stores by the daily rows ``computed``, with changes against the latest earlier row."""
    stored = _stored_closes(spark, stores, days[-1])
    if stored is None:
        history = spark.createDataFrame([], "ISIN string, Date date, closing_price double")
    else:
        # Only computed instruments matter. Of the days before the first one replaced,
        # each needs its latest close, which map tasks find before anything is shuffled.
        stored = stored.where(~F.col("Date").isin(*days)).join(computed.select("ISIN").distinct(), "ISIN", "left_semi")
        history = last_close.latest(stored, days[0]).select("ISIN", "Date", F.col("close").alias("closing_price"))
    result = scratch.materialize(report_rows(computed, history))
    _write_stores(spark, stores, computed, result, days, scratch)


def upsert(spark: SparkSession, new_rows: DataFrame, stores: Stores) -> None:
    """Merge stored-form rows into the report store by (ISIN, Date).

    Only the dates that ``new_rows`` touch are rewritten: their stored rows
    without a new row are kept, the others replaced. Repeating the merge
    changes nothing. The merged rows are written to a run table before the
    store write, so the job never reads a partition while replacing it.

    The latest-close table is marked for a rebuild, and a daily store takes the
    new values for the same keys, so that later runs compare with merged closes.
    """
    new = new_rows.select(*STORED_REPORT_COLUMNS)
    with RunScratch(spark, "upsert") as scratch:
        new = scratch.materialize(new)
        stored = read_report_store(spark, stores.report, stores.targets)
        staged = scratch.materialize(_merged(stored, new, STORED_REPORT_COLUMNS))
        daily, staged_daily = read_daily_store(spark, stores.daily), None
        if daily is not None:
            as_daily = new.select(
                "ISIN",
                "Date",
                F.col("opening_price_eur").alias("opening_price"),
                F.col("closing_price_eur").alias("closing_price"),
                F.col("minimum_price_eur").alias("minimum_price"),
                F.col("maximum_price_eur").alias("maximum_price"),
                "daily_traded_volume",
            )
            staged_daily = scratch.materialize(_merged(daily, as_daily, DAILY_COLUMNS))
        last_close.mark_pending(spark, stores.closes)
        if staged_daily is not None:
            write_dates(staged_daily, stores.daily)
        write_dates(staged, stores.report, stores.targets)


def _merged(stored: DataFrame | None, new: DataFrame, columns) -> DataFrame:
    """``new`` plus the stored rows of the dates it touches that it does not replace."""
    if stored is None:
        return new.select(*columns)
    touched = new.select("Date").distinct()
    kept = stored.join(touched, "Date", "left_semi").join(new.select("ISIN", "Date"), ["ISIN", "Date"], "left_anti")
    return new.select(*columns).unionByName(kept.select(*columns))
