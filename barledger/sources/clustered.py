"""Daily rows stored by instrument: a bucketed table whose windows need no shuffle.

The daily store under ``sources.store`` has one folder for each date, which suits
runs that replace dates. This table serves the other direction, whole histories
of instruments: rows are bucketed on ISIN, so previous closes, moving averages
and joins on ISIN read each bucket where it lies. It is a catalog table, because
Spark keeps the bucketing in the catalog, and has one partition for each year.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barledger.schema import DAILY_STORE_SCHEMA
from barledger.session import RunScratch

BUCKETS = 64
_COLUMNS = [f.name for f in DAILY_STORE_SCHEMA.fields]


def _laid_out(daily: DataFrame, buckets: int) -> DataFrame:
    # Partitioned like the buckets, so a write leaves one file for each bucket and year.
    return daily.select(*_COLUMNS, F.year("Date").alias("year")).repartition(buckets, "ISIN")


def create_clustered_store(daily: DataFrame, table: str, path: str | None = None, buckets: int = BUCKETS) -> None:
    """Create ``table`` from unrounded daily rows; it must not exist yet.

    ``path`` is where its files go, by default the catalog's warehouse.
    """
    writer = _laid_out(daily, buckets).write.format("parquet").partitionBy("year").bucketBy(buckets, "ISIN").sortBy("ISIN", "Date")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def read_clustered_store(spark: SparkSession, table: str) -> DataFrame:
    """The daily rows of ``table``."""
    return spark.table(table).select(*_COLUMNS)


def replace_clustered_days(daily: DataFrame, table: str) -> None:
    """Put the rows of ``daily`` in place of all rows that ``table`` has on the same dates.

    Only the years of these dates are written again; years are replaced as a
    whole once their new files are complete, so a year keeps one file for each
    bucket however often days arrive. Years that others write meanwhile must differ.
    Calendar days are all that reaches the driver.
    """
    # Tables take the overwrite mode from the session only; this one is the job's own.
    spark = daily.sparkSession.newSession()
    spark.catalog.setCurrentDatabase(daily.sparkSession.catalog.currentDatabase())
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    with RunScratch(spark, "clustered-store") as scratch:
        new = scratch.materialize(daily.select(*_COLUMNS))
        days = [r["Date"] for r in new.select("Date").distinct().collect()]
        if not days:
            return
        stored = spark.table(table)
        kept = stored.where(F.col("year").isin(sorted({d.year for d in days})) & ~F.col("Date").isin(*days))
        # A table cannot be read and overwritten by the same job.
        rows = scratch.materialize(kept.select(*_COLUMNS).unionByName(new))
        _laid_out(rows, _buckets(spark, table)).write.insertInto(table, overwrite=True)


def _buckets(spark: SparkSession, table: str) -> int:
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Num Buckets'").first()
    return int(described["data_type"])
