"""Incremental runs that also rebuild the days of files which landed late."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barledger.operators.clean import drop_incomplete, select_source
from barledger.operators.daily import DAILY_COLUMNS, daily_aggregate
from barledger.operators.quality import last_processing_times
from barledger.plans.incremental import RunOutcome, Stores, plan_dates, replace_dates
from barledger.session import RunScratch
from barledger.sources.csv import read_bar_csv, scan_dates
from barledger.sources.ledger import read_ledger, record_dates


def run_with_late_files(
    spark: SparkSession, stores: Stores, files: DataFrame, first, end, run_stamp: dt.datetime
) -> RunOutcome:
    """Run from ``first`` through ``end`` and heal earlier days with rows in late files.

    ``files`` lists the delivered files (``source_path``, ``landed_at``,
    ``folder_date``), see :func:`barledger.operators.quality.delivered_files`. A
    file is late if it landed after the last time the ledger recorded its folder
    date. Healed and pending days are computed from all their bars, whatever folder
    holds them, so such a run scans every file once, after those in the folders of late
    ones; a run without either kind of day scans none. Folder dates of late files are
    recorded again, which makes a second run a no-op.
    """
    outcome = plan_dates(spark, stores, first, end)
    recorded = [d for d in outcome.dates if outcome.resume_date <= d]
    ledger = read_ledger(spark, stores.ledger, stores.sep)
    with RunScratch(spark, "late-files") as scratch:
        healed, late_folders = [], []
        if ledger is not None:
            late = scratch.materialize(
                files.join(last_processing_times(ledger), "folder_date")
                .where(F.col("landed_at") > F.col("last_processed_at"))
                .select("source_path", "folder_date")
            )
            # Calendar days only, whatever the number of files.
            late_folders = sorted(r["folder_date"] for r in late.select("folder_date").distinct().collect())
        if not recorded and not late_folders:
            return outcome
        layout = {"sep": stores.sep, "schema": stores.file_schema, "suffix": stores.suffix}
        named = lambda bars: select_source(bars, {**stores.columns, "source_path": "source_path"}) if stores.columns else bars
        bars = named(read_bar_csv(spark, stores.source_root, stores.source_root, **layout))
        if late_folders:
            arrived = named(scan_dates(spark, stores.source_root, late_folders, **layout))
            dates = arrived.join(late, "source_path", "left_semi").select("Date").distinct()
            healed = [r["Date"] for r in dates.where("Date is not null").collect()]
        days = sorted({*recorded, *healed})
        wanted = F.col("Date").isin(*days)
        if recorded:
            wanted |= F.col("Date") >= F.lit(outcome.resume_date)
        computed = scratch.materialize(daily_aggregate(drop_incomplete(bars).where(wanted)).select(*DAILY_COLUMNS))
        replace_dates(spark, stores, days, computed, scratch)
    record_dates(spark, stores.ledger, [*recorded, *late_folders], run_stamp, stores.sep)
    outcome.recorded = [*recorded, *late_folders]
    return outcome
