"""Calendar and ledger operators: processed, missing and pending dates.

``processed_dates``, ``missing_dates``, ``resume_date`` and ``pending_dates`` take
optional ``keys``. Without keys they work on the single ledger of a job; with
``keys=["ISIN"]`` they answer for every instrument that ``processed`` names, and
only ever build the days they return.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barledger.functions.dates import date_spine, is_weekday, parse_date, parse_processing_time, shift_date_text


def _date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def calendar_days(spark: SparkSession, first, end) -> DataFrame:
    """One row per calendar day from ``first`` through ``end`` (``source_date``).

    The range is a job parameter, so its size is set by the caller, not by the
    data; an empty frame results when ``first`` is after ``end``.
    """
    return spark.range(1).select(
        date_spine(F.lit(_date(first)), F.lit(_date(end))).alias("source_date")
    )


def processed_dates(ledger: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct processed dates of a ledger, parsed strictly as ``yyyy-MM-dd``."""
    return ledger.select(*keys, parse_date("source_date").alias("source_date")).distinct()


def missing_ranges(processed: DataFrame, first, end, keys: Sequence[str]) -> DataFrame:
    """Per key, the runs of days from ``first`` through ``end`` that ``processed`` lacks.

    One row per run (``keys``, ``gap_start``, ``gap_end``), found between neighbouring
    processed days. Days outside the range only make a key known, as does a null
    day; such a key may lack the whole range. No rows if ``first`` is after ``end``.
    """
    keys, first, end = list(keys), _date(first), _date(end)
    before, after = F.lit(first - dt.timedelta(days=1)), F.lit(end + dt.timedelta(days=1))
    day = F.greatest(F.least(F.coalesce("source_date", before), after), before)
    known = processed.where(F.lit(first <= end)).select(*keys, day.alias("_day")).distinct()
    by_day = Window.partitionBy(*keys).orderBy("_day")
    # The run in front of every processed day, and the one behind the last.
    front = F.struct(F.date_add(F.coalesce(F.lag("_day").over(by_day), before), 1).alias("gap_start"), F.date_sub("_day", 1).alias("gap_end"))
    behind = F.when(F.lead("_day").over(by_day).isNull(), F.struct(F.date_add("_day", 1).alias("gap_start"), F.lit(end).alias("gap_end")))
    return (
        known.withColumn("_gap", F.array(front, behind))
        .select(*keys, F.inline("_gap"))
        .where(F.col("gap_start") <= F.col("gap_end"))
    )


def missing_dates(spark: SparkSession, processed: DataFrame, first, end, keys: Sequence[str] = ()) -> DataFrame:
    """Calendar days from ``first`` through ``end`` that ``processed`` lacks, per key if there are ``keys``.

    ``processed`` has the keys and ``source_date``. The look-back day before
    ``first`` is not considered, and repeats do not matter.
    """
    if keys:
        gaps = missing_ranges(processed, first, end, keys)
        return gaps.select(*keys, date_spine("gap_start", "gap_end").alias("source_date"))
    return calendar_days(spark, first, end).join(processed, "source_date", "left_anti")


def resume_date(spark: SparkSession, processed: DataFrame | None, first, end, keys: Sequence[str] = ()) -> DataFrame:
    """The earliest missing day and the look-back day before it: one row, or one per key; none if nothing is missing.

    Without a ledger (``processed`` is None) the resume date is ``first``; with
    ``keys`` there must be one, since it names the keys.
    """
    if keys:
        days = missing_ranges(processed, first, end, keys).groupBy(*keys).agg(F.min("gap_start").alias("resume_date"))
        return days.select(*keys, "resume_date", F.date_sub("resume_date", 1).alias("lookback_date"))
    if processed is None:
        days = calendar_days(spark, first, end)
    else:
        days = missing_dates(spark, processed, first, end)
    return (
        days.agg(F.min("source_date").alias("resume_date"))
        .where(F.col("resume_date").isNotNull())
        .select("resume_date", F.date_sub("resume_date", 1).alias("lookback_date"))
    )


def pending_dates(spark: SparkSession, processed: DataFrame | None, first, end, keys: Sequence[str] = ()) -> DataFrame:
    """Every day from the look-back day through ``end``, with the resume date, per key if there are ``keys``.

    Processed days after the resume date are included: the next run reads them
    again. No rows when nothing is missing or ``first`` is after ``end``.
    """
    resume = resume_date(spark, processed, first, end, keys)
    return resume.select(
        *keys,
        date_spine(F.col("lookback_date"), F.lit(_date(end))).alias("source_date"),
        "resume_date",
    )


def ledger_compact(ledger: DataFrame) -> DataFrame:
    """One row per processed date: entry count, first and last processing time."""
    stamp = parse_processing_time("datetime_of_processing")
    return ledger.groupBy(parse_date("source_date").alias("source_date")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.min(stamp).alias("first_processed_at"),
        F.max(stamp).alias("last_processed_at"),
    )


def shift_dates(df: DataFrame, column: str, fmt: str, days: int, default=None) -> DataFrame:
    """Keep ``column`` as text and add ``shifted_date``: parsed, moved back, formatted."""
    return df.select(
        F.col(column), shift_date_text(column, fmt, days, default).alias("shifted_date")
    )


def instrument_gaps(bars: DataFrame, keys: Sequence[str] = ("ISIN",)) -> DataFrame:
    """Weekdays inside each instrument's history on which it has no bar.

    The days between one trading day and the next are listed, so bars are read
    once and nothing is joined. Weekends are never gaps; no holiday list is applied.
    """
    keys = list(keys)
    present = bars.select(*keys, "Date").distinct()
    following = F.lead("Date").over(Window.partitionBy(*keys).orderBy("Date"))
    return (
        present.withColumn("_next", following)
        .where(F.date_diff("_next", "Date") > 1)
        .select(*keys, date_spine(F.date_add("Date", 1), F.date_sub("_next", 1)).alias("missing_date"))
        .where(is_weekday("missing_date"))
    )


def instrument_resume_dates(bars: DataFrame, keys: Sequence[str] = ("ISIN",)) -> DataFrame:
    """Per instrument with a gap: its earliest gap and the day before it."""
    gaps = instrument_gaps(bars, keys)
    return (
        gaps.groupBy(*keys)
        .agg(F.min("missing_date").alias("resume_date"))
        .select(*keys, "resume_date", F.date_sub("resume_date", 1).alias("lookback_date"))
    )


def forward_filled_closes(report: DataFrame, end) -> DataFrame:
    """Gap-free weekday close series per instrument through ``end``.

    Per ISIN one row per Monday to Friday from its first report Date (or the
    next weekday) through ``end``. A day without a report row carries the
    close of the latest earlier report row, weekend rows included, and is
    marked ``filled``.

    Every report row fills the days up to the instrument's next row, so the
    report is computed once and one window over its rows is enough.
    """
    last_day = F.lit(_date(end))
    following = F.lead("Date").over(Window.partitionBy("ISIN").orderBy("Date"))
    return (
        report.select("ISIN", F.col("Date").alias("_own"), "closing_price_eur", following.alias("_next"))
        .withColumn("_until", F.least(F.date_sub("_next", 1), last_day))
        .select("ISIN", date_spine("_own", "_until").alias("Date"), "closing_price_eur", "_own")
        .where(is_weekday("Date"))
        .select("ISIN", "Date", "closing_price_eur", (F.col("Date") != F.col("_own")).alias("filled"))
    )
