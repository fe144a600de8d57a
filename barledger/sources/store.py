"""Report and daily stores: Parquet datasets partitioned by ``Date``.

Runs replace whole dates with dynamic partition overwrite, so a rerun of the
same dates overwrites rather than appends, and other dates stay untouched.
"""

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barledger.schema import DAILY_STORE_SCHEMA, STORED_REPORT_SCHEMA
from barledger.sources import fs
from barledger.sources.sinks import parquet_sink


def read_store(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """A Date-partitioned store in ``schema``'s column order, or None if absent.

    Filters on Date prune whole partitions before any file is opened.
    """
    if not fs.exists(spark, path):
        return None
    names = [f.name for f in schema.fields]
    return spark.read.schema(schema).option("basePath", path).parquet(path).select(*names)


def read_report_store(spark: SparkSession, path: str, targets: Mapping[str, str] | None = None) -> DataFrame | None:
    """The stored report. ``targets`` maps report columns to other names they have in the store."""
    names = {f.name: (targets or {}).get(f.name, f.name) for f in STORED_REPORT_SCHEMA.fields}
    schema = T.StructType([T.StructField(names[f.name], f.dataType) for f in STORED_REPORT_SCHEMA.fields])
    stored = read_store(spark, path, schema)
    if stored is None:
        return None
    return stored.select(*[F.col(target).alias(name) for name, target in names.items()])


def read_daily_store(spark: SparkSession, path: str) -> DataFrame | None:
    return read_store(spark, path, DAILY_STORE_SCHEMA)


def write_dates(df: DataFrame, path: str, targets: Mapping[str, str] | None = None) -> None:
    """Replace the Date partitions present in ``df``; keep all other dates."""
    targets = targets or {}
    renamed = df.select(*[F.col(c).alias(targets.get(c, c)) for c in df.columns])
    parquet_sink(renamed, path, partition_by=[targets.get("Date", "Date")], dynamic=True)


def emptied_dates(df: DataFrame, path: str, days: Iterable[dt.date], date_column: str = "Date") -> list[dt.date]:
    """Those of ``days`` that the store has a partition for and ``df`` has no row on.

    Only calendar days reach the driver. A store without partitions on these
    days, as in a run that moves forward, costs one listing.
    """
    names = set(fs.list_names(df.sparkSession, path))
    stored = [d for d in days if f"{date_column}={d.isoformat()}" in names]
    if not stored:
        return []
    written = df.where(F.col("Date").isin(*stored)).select("Date").distinct().collect()
    return sorted(set(stored) - {r["Date"] for r in written})


def write_empty_dates(df: DataFrame, path: str, days: Iterable[dt.date], date_column: str = "Date") -> None:
    """Replace the partitions of ``days`` with empty ones; ``df`` gives the columns.

    A dynamic overwrite only replaces dates that have rows.
    """
    schema = T.StructType([f for f in df.schema.fields if f.name != "Date"])
    for day in days:
        df.sparkSession.createDataFrame([], schema).write.mode("overwrite").parquet(
            f"{path}/{date_column}={day.isoformat()}"
        )
