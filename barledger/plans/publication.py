"""Editions of the report: published as a whole, readable side by side.

An edition is a manifest that names one folder of rows for every report date. A new
edition writes the dates that changed to folders of its own and takes over the other
folders, so nothing that readers use is ever rewritten. The manifest comes last.
Spark marks a finished table with a ``_SUCCESS`` file, and readers only look at
manifests that have it: until then they see the edition before, whatever happens to
the publication. One publication runs at a time; after a failure the next one takes
the same number.
"""

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barledger.schema import STORED_REPORT_COLUMNS, STORED_REPORT_SCHEMA
from barledger.sources import fs

_MANIFEST = "Date date, folder string"


def _manifest_path(root: str, edition: int) -> str:
    return f"{root}/manifests/{edition:08d}"


def editions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the published editions, oldest first."""
    return sorted(int(p.rsplit("/", 1)[1]) for p in fs.parents_of(spark, f"{root}/manifests/*/_SUCCESS"))


def _manifest(spark: SparkSession, root: str, edition: int) -> DataFrame:
    return spark.read.schema(_MANIFEST).parquet(_manifest_path(root, edition))


def publish(spark: SparkSession, root: str, report: DataFrame, dates: Iterable[dt.date] | None = None) -> int:
    """Publish the next edition of the stored-form ``report`` and return its number.

    With ``dates`` the report holds the new rows of these dates only, and all others
    stay as in the edition before; a date without new rows disappears.
    """
    known = editions(spark, root)
    edition = known[-1] + 1 if known else 1
    # A folder name of its own keeps what a failed publication left out of the way.
    folder = f"{edition:08d}-{uuid.uuid4().hex[:12]}"
    rows = report.select(*STORED_REPORT_COLUMNS)
    if dates is not None:
        dates = list(dates)
        rows = rows.where(F.col("Date").isin(*dates))
    rows.withColumn("day", F.col("Date")).repartition("day").write.partitionBy("day").parquet(f"{root}/rows/{folder}")
    written = [n.removeprefix("day=") for n in fs.list_names(spark, f"{root}/rows/{folder}") if n.startswith("day=")]
    manifest = spark.createDataFrame([(dt.date.fromisoformat(d), f"{folder}/day={d}") for d in written], _MANIFEST)
    if dates is not None and known:
        manifest = manifest.union(_manifest(spark, root, known[-1]).where(~F.col("Date").isin(*dates)))
    manifest.coalesce(1).write.mode("overwrite").parquet(_manifest_path(root, edition))
    return edition


def read_edition(spark: SparkSession, root: str, edition: int | None = None, first=None, end=None) -> DataFrame:
    """The report as published in ``edition`` (the latest if none is named).

    ``first`` and ``end`` limit the dates; folders of other dates are not opened.
    An unknown edition is an error; without any edition the report is empty.
    """
    known = editions(spark, root)
    if edition is None and not known:
        return spark.createDataFrame([], STORED_REPORT_SCHEMA)
    edition = known[-1] if edition is None else edition
    if edition not in known:
        raise ValueError(f"edition {edition} has not been published")
    manifest = _manifest(spark, root, edition)
    if first is not None:
        manifest = manifest.where(F.col("Date") >= F.lit(first).cast("date"))
    if end is not None:
        manifest = manifest.where(F.col("Date") <= F.lit(end).cast("date"))
    folders = [f"{root}/rows/{r['folder']}" for r in manifest.collect()]  # one for each calendar day
    if not folders:
        return spark.createDataFrame([], STORED_REPORT_SCHEMA)
    return spark.read.schema(STORED_REPORT_SCHEMA).parquet(*folders)


def read_all_editions(spark: SparkSession, root: str) -> DataFrame:
    """Every published edition, one below the other, with its number as ``edition``."""
    out = spark.createDataFrame([], STORED_REPORT_SCHEMA).select(F.lit(0).alias("edition"), "*")
    for edition in editions(spark, root):
        out = out.union(read_edition(spark, root, edition).select(F.lit(edition).alias("edition"), "*"))
    return out
