"""Small file-system queries through Hadoop's FileSystem API.

Only metadata calls (exists, glob) run on the Spark driver; they are the same
listings a Spark scan performs before it plans its tasks.
"""

from urllib.parse import urlparse

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def glob_matches(spark: SparkSession, pattern: str) -> bool:
    """True when a Hadoop glob pattern matches at least one path."""
    fs, p = _fs_path(spark, pattern)
    found = fs.globStatus(p)
    return found is not None and len(found) > 0


def parents_of(spark: SparkSession, pattern: str) -> list[str]:
    """The folders that hold the files matching a Hadoop glob pattern."""
    fs, p = _fs_path(spark, pattern)
    return [status.getPath().getParent().toString() for status in fs.globStatus(p) or []]


def path_part(path: str) -> str:
    """The path component of a local path or URI, without a trailing slash."""
    parsed = urlparse(path)
    part = parsed.path if parsed.scheme else path
    return part.rstrip("/")


def delete_tree(spark: SparkSession, path: str) -> None:
    """Remove a folder tree; callers pass only folders their own run created."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (replacing one that exists)."""
    fs, p = _fs_path(spark, path)
    fs.create(p, True).close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder (empty if it is absent)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]


def list_times(spark: SparkSession, path: str) -> dict[str, float]:
    """Names of the entries directly inside a folder, with their modification times in seconds."""
    fs, p = _fs_path(spark, path)
    return {s.getPath().getName(): s.getModificationTime() / 1000 for s in fs.listStatus(p)}
