"""Merging the small files that frequent runs leave in the stored report and the ledger.

Parts with several files are first copied whole to a folder beside the store, then
put in their place. A run that stops in between leaves the finished copy, and the next
one puts it in place before anything else; copies that were not finished are passed
over. So no row is lost or repeated. Run it while no other job writes to the stores.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barledger.plans.incremental import Stores
from barledger.sources import fs
from barledger.sources.ledger import append_ledger, read_ledger
from barledger.sources.sinks import parquet_sink

_DONE = "_in_place"


def _copies(path: str) -> str:
    return path.rstrip("/") + "_merged"


def _parts(df: DataFrame, part) -> DataFrame:
    """Rows and files that hold rows, by part."""
    return (
        df.select(part.alias("part"), F.col("_metadata.file_path").alias("file"))
        .groupBy("part")
        .agg(F.count("*").alias("row_count"), F.count_distinct("file").alias("files"))
    )


def _put_in_place(spark: SparkSession, copy: str, put) -> None:
    put(spark.read.parquet(f"{copy}/rows"))
    fs.touch(spark, f"{copy}/{_DONE}")


def _finish_earlier(spark: SparkSession, path: str, put) -> None:
    """Put copies in place that a stopped run had finished."""
    for rows in fs.parents_of(spark, f"{_copies(path)}/*/rows/_SUCCESS"):
        copy = rows.rsplit("/", 1)[0]
        if not fs.exists(spark, f"{copy}/{_DONE}"):
            _put_in_place(spark, copy, put)


def _merge(spark: SparkSession, path: str, rows: DataFrame, put) -> None:
    copy = f"{_copies(path)}/{uuid.uuid4().hex}"
    rows.write.parquet(f"{copy}/rows")
    _put_in_place(spark, copy, put)
    fs.delete_tree(spark, copy)


def compact_stores(spark: SparkSession, stores: Stores) -> DataFrame:
    """Merge the files of each report Date and of the ledger into one; rows stay as they are.

    Returns one row per part (a Date as text, or ``ledger``) with its rows and its
    files before and after. Parts with one file are left alone. An absent store has no parts.
    """
    column = (stores.targets or {}).get("Date", "Date")
    report, ledger = stores.report.rstrip("/"), stores.ledger.rstrip("/")

    def put_report(rows: DataFrame) -> None:
        parquet_sink(rows, report, partition_by=[column], dynamic=True)

    def put_ledger(rows: DataFrame) -> None:
        append_ledger(spark, ledger, rows, stores.sep, replace=True)

    counted = []
    if fs.exists(spark, report):
        _finish_earlier(spark, report, put_report)
        read = lambda: spark.read.option("basePath", report).parquet(report)
        part = F.col(column).cast("string")
        # One row for each calendar day.
        before = {r["part"]: r["files"] for r in _parts(read(), part).collect()}
        crowded = [p for p, files in before.items() if files > 1]
        if crowded:
            _merge(spark, report, read().where(part.isin(*crowded)), put_report)
        counted.append((_parts(read(), part), before))
    if fs.exists(spark, ledger) or fs.exists(spark, _copies(ledger)):
        _finish_earlier(spark, ledger, put_ledger)
        part = F.lit("ledger")
        before = {r["part"]: r["files"] for r in _parts(read_ledger(spark, ledger, stores.sep), part).collect()}
        if before.get("ledger", 0) > 1:
            _merge(spark, ledger, read_ledger(spark, ledger, stores.sep), put_ledger)
        counted.append((_parts(read_ledger(spark, ledger, stores.sep), part), before))
    schema = "part string, row_count bigint, files_before bigint, files_after bigint"
    rows = [(r["part"], r["row_count"], before[r["part"]], r["files"]) for after, before in counted for r in after.collect()]
    return spark.createDataFrame(rows, schema)
