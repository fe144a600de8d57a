"""Data-quality checks on delivered bars: copies, bad prices, misfiled and late files."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barledger.functions.dates import folder_date, is_weekday, parse_date, parse_processing_time
from barledger.operators.clean import copies_together, missing_columns
from barledger.schema import SOURCE_COLUMNS

# Weekdays on which the exchange is closed in the covered calendar.
CLOSED_WEEKDAYS = ["2024-12-24", "2024-12-25", "2024-12-26", "2024-12-31"]


def cross_file_duplicates(bars: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Pairs of files that carry the same bar rows, with the number shared.

    Rows are compared on the source columns (null matches null, NaN matches
    NaN). Each distinct row is reduced to the sorted set of files holding it;
    rows found in one file only drop out. Pairs are formed once per
    distinct *set of files*, not per row, and weighted by how many rows share
    that set. They are rows from the start: no value ever holds all pairs.
    """
    cols = list(columns) if columns is not None else list(SOURCE_COLUMNS)
    file_sets = (
        copies_together(bars, cols)
        .groupBy("_copy", *cols)
        .agg(F.array_sort(F.collect_set("source_path")).alias("files"))
        .where(F.size("files") >= 2)
        .groupBy("files")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    firsts = file_sets.select("rows", "files", F.posexplode("files").alias("at", "file_a"))
    others = F.slice("files", F.col("at") + 2, F.size("files"))
    return (
        firsts.select("file_a", F.explode(others).alias("file_b"), "rows")
        .groupBy("file_a", "file_b")
        .agg(F.sum("rows").cast("bigint").alias("shared_rows"))
    )


def volume_restatement(clean_bars: DataFrame) -> DataFrame:
    """Instrument-days whose volume is inflated by repeated deliveries of a bar.

    Bars equal in all source columns are copies, whatever file they came in.
    Returns the volume as reported, the volume with each bar counted once and
    the number of extra bars, where the two volumes differ.
    """
    counted = copies_together(clean_bars, SOURCE_COLUMNS).groupBy("_copy", *SOURCE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        counted.groupBy("ISIN", "Date")
        .agg(
            F.sum(F.col("TradedVolume") * F.col("_n")).cast("bigint").alias("reported_volume"),
            F.sum("TradedVolume").cast("bigint").alias("restated_volume"),
            F.sum(F.col("_n") - 1).cast("bigint").alias("extra_bars"),
        )
        .where("reported_volume <> restated_volume")
    )


def _ok(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(c)
    return cond


def price_rules() -> dict:
    """Price rules: name -> (prices the rule reads, condition when broken)."""
    start, high, low, end = (F.col(c) for c in ("StartPrice", "MaxPrice", "MinPrice", "EndPrice"))
    return {
        "min_above_max": (("MinPrice", "MaxPrice"), low > high),
        "start_outside": (("StartPrice", "MinPrice", "MaxPrice"), (start < low) | (start > high)),
        "end_outside": (("EndPrice", "MinPrice", "MaxPrice"), (end < low) | (end > high)),
        "non_positive": (
            ("StartPrice", "MaxPrice", "MinPrice", "EndPrice"),
            (start <= 0) | (high <= 0) | (low <= 0) | (end <= 0),
        ),
    }


def _broken_rules() -> Column:
    """Names of the price rules that a bar breaks.

    A rule is skipped for a bar when a price it reads is null or NaN (Spark
    orders NaN above every number, so comparisons alone would misfire).
    """
    return F.array_compact(
        F.array(
            *[F.when(_ok(*reads) & cond, F.lit(name)) for name, (reads, cond) in price_rules().items()]
        )
    )


def bar_price_sanity(bars: DataFrame) -> DataFrame:
    """One row per (bar, broken price rule)."""
    return bars.select(
        "ISIN", "Date", "Time", "source_path", F.explode(_broken_rules()).alias("rule")
    )


def off_calendar_bars(bars: DataFrame, closed_weekdays: Sequence[str] = CLOSED_WEEKDAYS) -> DataFrame:
    """Bars dated on a weekend or on a closed weekday."""
    closed = [F.lit(dt.date.fromisoformat(d)) for d in closed_weekdays]
    return bars.where(~is_weekday("Date") | F.col("Date").isin(*closed)).select(
        "ISIN", "Date", "Time", "source_path"
    )


def misfiled_bars(bars: DataFrame) -> DataFrame:
    """Bars whose own Date differs from the date of their file's folder."""
    return (
        bars.select("ISIN", "Date", "Time", "source_path", folder_date("source_path").alias("folder_date"))
        .where(~F.col("Date").eqNullSafe(F.col("folder_date")))
    )


def first_processing_times(ledger: DataFrame) -> DataFrame:
    """Earliest processing time per ledger date (``folder_date``, ``first_processed_at``)."""
    return ledger.groupBy(parse_date("source_date").alias("folder_date")).agg(
        F.min(parse_processing_time("datetime_of_processing")).alias("first_processed_at")
    )


def last_processing_times(ledger: DataFrame) -> DataFrame:
    """Latest processing time per ledger date (``folder_date``, ``last_processed_at``)."""
    return ledger.groupBy(parse_date("source_date").alias("folder_date")).agg(
        F.max(parse_processing_time("datetime_of_processing")).alias("last_processed_at")
    )


def delivered_files(bars: DataFrame) -> DataFrame:
    """One row per delivered file: folder date, landing time and row count."""
    return bars.groupBy("source_path").agg(
        F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("rows")
    ).withColumn("folder_date", folder_date("source_path"))


def file_quality_report(bars: DataFrame) -> DataFrame:
    """One row per delivered file with counts of its doubtful rows.

    Rows can be incomplete (a null or NaN source column), misfiled (dated unlike
    their folder), badly priced (a broken price rule), repeated (beyond the first
    copy in the file) or known (a copy came in an earlier file; files that landed
    together are ordered by path). Copies are equal in all source columns, null
    matching null and NaN matching NaN.

    One shuffle of the bars brings all copies of a row together; counting copies and
    finding the first file need no other. The table of landing times has one row per
    file and is sent to every task.
    """
    landed = bars.groupBy(F.col("source_path").alias("_path")).agg(F.min("landed_at").alias("landed_at"))
    distinct = (
        copies_together(bars, SOURCE_COLUMNS)
        .groupBy("_copy", *SOURCE_COLUMNS, "source_path")
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(F.broadcast(landed), F.col("source_path") == F.col("_path"))
        .withColumn("_file", F.struct("landed_at", "source_path"))
    )
    first_file = F.min("_file").over(Window.partitionBy("_copy", *SOURCE_COLUMNS))
    tests = {
        "incomplete_rows": missing_columns(distinct, SOURCE_COLUMNS).isNotNull(),
        "misfiled_rows": ~F.col("Date").eqNullSafe(folder_date("source_path")),
        "bad_price_rows": F.size(_broken_rules()) > 0,
    }
    rows_if = lambda test: F.sum(F.when(test, F.col("_n")).otherwise(0)).cast("bigint")
    return (
        distinct.withColumn("_known", F.col("_file") > first_file)
        .groupBy("source_path", "landed_at")
        .agg(
            F.sum("_n").cast("bigint").alias("bar_rows"),
            *[rows_if(test).alias(name) for name, test in tests.items()],
            F.sum(F.col("_n") - 1).cast("bigint").alias("repeated_rows"),
            rows_if(F.col("_known")).alias("known_rows"),
        )
    )


def late_files(bars: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files that landed after the ledger first recorded their folder date.

    Files whose folder date the ledger lacks are not late. The file table and
    the per-date ledger table are both small; the join is left to adaptive
    execution, which broadcasts a side only once its real size is known.
    """
    return (
        delivered_files(bars)
        .join(first_processing_times(ledger), "folder_date", "inner")
        .where(F.col("landed_at") > F.col("first_processed_at"))
        .select("source_path", "folder_date", "landed_at", "first_processed_at", "rows")
    )


def late_dates_to_reprocess(bars: DataFrame, ledger: DataFrame) -> DataFrame:
    """Bar dates with rows in late files: distinct late files and their rows.

    Bars are read once and counted per file and date; a file's landing time is
    the latest of its rows.
    """
    landed = F.max("landed_at").over(Window.partitionBy("source_path"))
    return (
        bars.groupBy("source_path", "Date")
        .agg(F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("n"))
        .withColumn("landed_at", landed)
        .withColumn("folder_date", folder_date("source_path"))
        .join(first_processing_times(ledger), "folder_date")
        .where(F.col("landed_at") > F.col("first_processed_at"))
        .groupBy("Date")
        .agg(F.count(F.lit(1)).alias("late_files"), F.sum("n").cast("bigint").alias("late_rows"))
    )
