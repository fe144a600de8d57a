"""The daily report as it stood at any time, kept current while files land.

Every landing may change rows of any day: a late or re-sent file revises the day its
bars belong to. For each micro-batch the job stores what its landings bring to each
instrument's day, and then rebuilds the revisions of the days they touch from all
that has been stored for these days. So revisions follow landing times, whatever
order files arrive in and however they fall into batches.

Both writes replace whole partitions that belong to the batch or its days. A batch
that is repeated after a failure therefore leaves the same rows.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barledger.functions.numeric import round2
from barledger.operators.clean import drop_incomplete
from barledger.operators.daily import combined_parts, partial_days, start_prices
from barledger.schema import BAR_SCHEMA
from barledger.sources import fs
from barledger.sources.sinks import parquet_sink
from barledger.streaming.ingest import ANY_FILE_AGE

_BAR = "struct<Time: string, StartPrice: double>"
_PARTS = (
    f"ISIN string, landed_at timestamp_ntz, first_bar {_BAR}, last_bar {_BAR}, minimum_price double, "
    "maximum_price double, daily_traded_volume bigint, Date date, batch_id bigint"
)
_REVISIONS = (
    "ISIN string, Date date, revision bigint, known_from timestamp_ntz, known_until timestamp_ntz, "
    "opening_price_eur double, closing_price_eur double, minimum_price_eur double, "
    "maximum_price_eur double, daily_traded_volume bigint"
)


def report_revisions(parts: DataFrame) -> DataFrame:
    """All revisions of the report rows whose parts are given (see :func:`partial_days`, by ``landed_at``).

    A row gets a revision when it first appears and whenever a later landing changes
    one of its rounded prices or its volume. ``known_until`` is null on the last one.
    """
    landings = parts.groupBy("ISIN", "Date", "landed_at").agg(
        F.min("first_bar").alias("first_bar"),
        F.max("last_bar").alias("last_bar"),
        F.min("minimum_price").alias("minimum_price"),
        F.max("maximum_price").alias("maximum_price"),
        F.sum("daily_traded_volume").alias("daily_traded_volume"),
    )
    in_time = Window.partitionBy("ISIN", "Date").orderBy("landed_at")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    standing = start_prices(
        landings.select("ISIN", "Date", "landed_at", *[a.over(so_far).alias(c) for c, a in combined_parts().items()])
    )
    values = F.struct(
        *[round2(f"{c}_price").alias(f"{c}_price_eur") for c in ("opening", "closing", "minimum", "maximum")],
        "daily_traded_volume",
    )
    return (
        standing.select("ISIN", "Date", F.col("landed_at").alias("known_from"), values.alias("values"))
        .withColumn("before", F.lag("values").over(Window.partitionBy("ISIN", "Date").orderBy("known_from")))
        .where(~F.col("values").eqNullSafe(F.col("before")))
        .withColumns(
            {
                "revision": F.row_number().over(Window.partitionBy("ISIN", "Date").orderBy("known_from")).cast("bigint"),
                "known_until": F.lead("known_from").over(Window.partitionBy("ISIN", "Date").orderBy("known_from")),
            }
        )
        .select("ISIN", "Date", "revision", "known_from", "known_until", "values.*")
    )


def start_report_revisions(
    spark: SparkSession,
    landing_path: str,
    store_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the revisions under ``store_path`` current with the bar files landing in ``landing_path``.

    Files are Parquet with the bars schema. The store also holds the stream's
    checkpoint, so a restart on the same store goes on where it stopped.
    ``available_now`` takes what has landed and stops.
    """
    parts_path = f"{store_path}/parts"

    def revise(batch: DataFrame, batch_id: int) -> None:
        parts = partial_days(drop_incomplete(batch), "landed_at").withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        parquet_sink(parts, parts_path, partition_by=["Date", "batch_id"], dynamic=True)
        if not fs.glob_matches(spark, f"{parts_path}/Date=*/batch_id={batch_id}"):
            return
        stored = spark.read.schema(_PARTS).parquet(parts_path)
        # Calendar days, told by the folders of this batch.
        days = [r["Date"] for r in stored.where(F.col("batch_id") == batch_id).select("Date").distinct().collect()]
        revisions = report_revisions(stored.where(F.col("Date").isin(*days)))
        parquet_sink(revisions, f"{store_path}/revisions", partition_by=["Date"], dynamic=True)

    stream = spark.readStream.schema(BAR_SCHEMA).option("maxFileAge", ANY_FILE_AGE)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = stream.parquet(landing_path).writeStream.foreachBatch(revise)
    writer = writer.option("checkpointLocation", f"{store_path}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_revisions(spark: SparkSession, store_path: str, as_of=None) -> DataFrame:
    """All revisions, or the report as it stood at the time ``as_of``."""
    path = f"{store_path}/revisions"
    if not fs.exists(spark, path):
        return spark.createDataFrame([], _REVISIONS)
    revisions = spark.read.schema(_REVISIONS).parquet(path)
    columns = [f.name for f in spark.createDataFrame([], _REVISIONS).schema]
    revisions = revisions.select(*columns)
    if as_of is None:
        return revisions
    at = F.lit(as_of).cast("timestamp_ntz")
    return revisions.where((F.col("known_from") <= at) & (F.col("known_until").isNull() | (F.col("known_until") > at)))
