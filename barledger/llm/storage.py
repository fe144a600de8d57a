"""Intermediate tables of one job, on the storage that all executors share."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from barledger.session import new_run_dir


class StagedTables:
    """Writes DataFrames as Parquet under ``spark.checkpoint.dir`` and rereads them.

    A written table cuts the lineage, is computed once and survives lost
    executors. The folder is this object's own; Hadoop removes it when the
    application ends, because lazily evaluated results may still read it.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = new_run_dir(spark, name)
        self._count = 0
        path = spark._jvm.org.apache.hadoop.fs.Path(self.root)
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        files.mkdirs(path)
        files.deleteOnExit(path)

    def keep(self, df: DataFrame) -> DataFrame:
        self._count += 1
        path = os.path.join(self.root, f"t{self._count}")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
