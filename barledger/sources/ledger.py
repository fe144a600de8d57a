"""The ledger of processed dates: an append-only CSV dataset.

The ledger is a folder of CSV files with a header (``source_date``,
``datetime_of_processing``), both kept as text. Each run adds a file; no run
rewrites or merges old rows, so repeats are normal and readers deduplicate.
"""

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barledger.schema import LEDGER_SCHEMA
from barledger.sources import fs


def read_ledger(spark: SparkSession, path: str, sep: str = ",") -> DataFrame | None:
    """The ledger's rows as text, or None when it does not exist yet (first run)."""
    if not fs.exists(spark, path):
        return None
    return (
        spark.read.schema(LEDGER_SCHEMA)
        .option("header", True)
        .option("sep", sep)
        .option("mode", "FAILFAST")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .csv(path)
    )


def ledger_rows(spark: SparkSession, dates: Iterable[dt.date], stamp: dt.datetime) -> DataFrame:
    """Ledger rows for ``dates`` stamped ``yyyy-MM-dd HH:mm:ss``."""
    texts = F.array(*[F.lit(d.isoformat()) for d in dates]).cast("array<string>")
    return spark.range(0, 1, 1, 1).select(
        F.explode(texts).alias("source_date"),
        F.lit(stamp.strftime("%Y-%m-%d %H:%M:%S")).alias("datetime_of_processing"),
    )


def append_ledger(spark: SparkSession, path: str, rows: DataFrame, sep: str = ",", replace: bool = False) -> None:
    """Append ledger rows as a new CSV file, or put them in place of all others; creates the ledger if needed.

    Rows are one per processed day, so the file is small.
    """
    (
        rows.select("source_date", "datetime_of_processing")
        .coalesce(1)
        .write.mode("overwrite" if replace else "append")
        .option("header", True)
        .option("sep", sep)
        .csv(path)
    )


def record_dates(
    spark: SparkSession, path: str, dates: Iterable[dt.date], stamp: dt.datetime, sep: str = ","
) -> None:
    """Append one stamped row per date."""
    append_ledger(spark, path, ledger_rows(spark, dates, stamp), sep)


