"""The latest stored close of every instrument, kept beside the stores.

An incremental run needs each instrument's latest close before its resume
date. Reading that from the stores means scanning their whole history on
every run; this table holds one row per instrument instead (date, close and
source rank: 2 for the unrounded daily store, 1 for the rounded report).

A bar may carry a date far ahead of its delivery. Rows dated after the end of the
run that wrote them are kept beside the latest one before, so they count neither
too early nor do they hide the close that the next run needs.

Protocol: a writer marks the table pending before it touches the stores and
refreshes it from the rows it wrote afterwards, which clears the mark. A
table that is missing or still marked (a writer failed in between) is not
trusted: readers fall back to the stores and the next refresh rebuilds it.
"""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barledger.session import RunScratch
from barledger.sources import fs

PENDING = "_PENDING"
# Marker whose name carries the latest Date in the table that is not ahead of its run, e.g. _through_2024-09-10.
THROUGH = "_through_"

SCHEMA = T.StructType(
    [
        T.StructField("ISIN", T.StringType()),
        T.StructField("Date", T.DateType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("rank", T.IntegerType()),
    ]
)
COLUMNS = [f.name for f in SCHEMA.fields]


def latest(closes: DataFrame, ahead_of: dt.date | None = None) -> DataFrame:
    """One row per ISIN: the latest date, and on equal dates the higher rank.

    Each date after ``ahead_of`` keeps a row of its own.
    """
    order = F.unix_date("Date").cast("bigint") * F.lit(4) + F.col("rank")
    ahead = F.when(F.col("Date") > F.lit(ahead_of), F.col("Date")) if ahead_of else F.lit(None).cast("date")
    return (
        closes.groupBy("ISIN", ahead.alias("_ahead"))
        .agg(
            F.max_by("Date", order).alias("Date"),
            F.max_by("close", order).alias("close"),
            F.max_by("rank", order).alias("rank"),
        )
        .drop("_ahead")
    )


def usable(spark: SparkSession, path: str) -> bool:
    """True when the table was completely written and no writer is pending."""
    return fs.exists(spark, f"{path}/_SUCCESS") and not fs.exists(spark, f"{path}/{PENDING}")


def through(spark: SparkSession, path: str) -> dt.date | None:
    """The latest Date in the table that is not ahead of its run, from its marker; None when unknown."""
    for name in fs.list_names(spark, path):
        if name.startswith(THROUGH):
            return dt.date.fromisoformat(name[len(THROUGH) :])
    return None


def read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(path).select(*COLUMNS)


def mark_pending(spark: SparkSession, path: str) -> bool:
    """Mark the table untrusted before the stores change.

    Returns whether the table could be trusted until now, which the writer
    passes on to :func:`refresh`.
    """
    trusted = usable(spark, path)
    if fs.exists(spark, path):
        fs.touch(spark, f"{path}/{PENDING}")
    return trusted


def refresh(
    spark: SparkSession,
    path: str,
    written: DataFrame,
    written_from: dt.date,
    history: Callable[[], DataFrame],
    scratch: RunScratch,
    trusted: bool,
    run_end: dt.date | None = None,
) -> None:
    """Bring the table in step with the stores after ``written`` replaced its dates.

    ``written`` holds the rows just written (ISIN, Date, close, rank), all
    dated on or after ``written_from``; their dates were replaced whole.
    ``history()`` returns every stored close and is read only for
    instruments whose latest row was on a replaced date and is gone now, or
    when the table was not trusted before this writer marked it
    (``trusted``, from :func:`mark_pending`). When the table ends before
    ``written_from`` (a run moving forward) only rows ahead of their run can be
    on a replaced date, and no history is needed.

    ``run_end`` is the last day that the run covers; rows after it are ahead of
    it. Without one (a repair of old days) the table's own end stays.
    """
    last = through(spark, path)
    ahead_of = max((d for d in (run_end, last) if d), default=None)
    if not trusted:
        candidates = history()
    else:
        old = read(spark, path)
        replaced = written.select("Date").distinct()
        if last is not None and last < written_from:
            settled = F.col("Date") <= F.lit(last)
            kept = old.where(settled).unionByName(old.where(~settled).join(replaced, "Date", "left_anti").select(*COLUMNS))
            candidates = kept.unionByName(written.select(*COLUMNS))
        else:
            kept = old.join(replaced, "Date", "left_anti")
            lost = (
                old.join(replaced, "Date", "left_semi")
                .join(written.select("ISIN", "Date"), ["ISIN", "Date"], "left_anti")
                .select("ISIN")
            )
            candidates = kept.unionByName(written.select(*COLUMNS))
            if lost.limit(1).count() > 0:
                candidates = candidates.unionByName(history().join(lost, "ISIN", "left_semi").select(*COLUMNS))
    new = latest(candidates, ahead_of)
    # Written to a run table first: the overwrite must not read what it
    # replaces. The latest Date is observed while that table is written.
    seen = Observation("last_close")
    staged = scratch.materialize(new.select(*COLUMNS).observe(seen, F.max(F.when(F.col("Date") <= F.lit(ahead_of), F.col("Date")) if ahead_of else F.col("Date")).alias("through")))
    latest_date = seen.get.get("through")
    staged.write.mode("overwrite").parquet(path)
    if latest_date is not None:
        fs.touch(spark, f"{path}/{THROUGH}{latest_date.isoformat()}")
