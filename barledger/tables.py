"""Loading the bars, ledger and stored report tables from a tables folder."""

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table (``bars``, ``ledger`` or ``report_store``) as Parquet."""
    return spark.read.parquet(table_path(tables_dir, name))
