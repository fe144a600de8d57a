"""Jobs that split or rewrite bar tables: quarantine and de-duplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barledger.operators.clean import deduplicate_bars, tag_completeness
from barledger.schema import BAR_SCHEMA

BAR_COLUMNS = [f.name for f in BAR_SCHEMA.fields]
SPLIT_SCHEMA = T.StructType(
    BAR_SCHEMA.fields
    + [T.StructField("missing_columns", T.StringType()), T.StructField("status", T.StringType())]
)


def quarantine_split(bars: DataFrame, path: str) -> None:
    """Write complete bars and incomplete bars (with their missing columns) apart.

    The output is one Parquet dataset partitioned by ``status``: ``clean``
    holds the complete bars unchanged and ``quarantine`` the incomplete ones
    with ``missing_columns``. Together they hold every input row once.

    Each part is written by a pass of its own. Rows then go from scan to file one by
    one, while a write of both parts at once would first sort each task's input.
    """
    tagged = tag_completeness(bars)
    complete = F.col("missing_columns").isNull()
    tagged.where(complete).write.mode("overwrite").parquet(f"{path}/status=clean")
    tagged.where(~complete).write.mode("overwrite").parquet(f"{path}/status=quarantine")


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    """Complete bars of a split, as they came in."""
    return spark.read.schema(SPLIT_SCHEMA).parquet(path).where(F.col("status") == "clean").select(*BAR_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Incomplete bars of a split with the names of their missing columns."""
    return (
        spark.read.schema(SPLIT_SCHEMA)
        .parquet(path)
        .where(F.col("status") == "quarantine")
        .select(*BAR_COLUMNS, "missing_columns")
    )


def write_deduplicated(bars: DataFrame, path: str) -> None:
    """Write one copy of each repeated bar (earliest landing) as a Parquet table."""
    deduplicate_bars(bars).write.mode("overwrite").parquet(path)
