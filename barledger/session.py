"""Where jobs keep their own intermediate tables on the cluster's shared storage."""

import os
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints (``spark.checkpoint.dir``)."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write intermediate tables "
            "need a folder on storage that every executor can reach"
        )
    return path


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), "barledger", f"{name}-{uuid.uuid4().hex[:12]}")


class RunScratch:
    """Intermediate tables of one run, written under the shared folder.

    Writing a table cuts the lineage in one pass (an eager RDD checkpoint
    computes its input twice) and survives lost executors. The folders are
    created by this object and removed by :meth:`close`, never any other path.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = new_run_dir(spark, name)
        self._count = 0

    def materialize(self, df):
        """Write ``df`` as Parquet in the run folder and read it back."""
        self._count += 1
        path = os.path.join(self.root, f"t{self._count}")
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def close(self) -> None:
        from barledger.sources import fs

        if self._count:
            fs.delete_tree(self.spark, self.root)

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        self.close()
        return False
