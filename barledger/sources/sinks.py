"""Writing tables as Parquet or CSV, replacing the target."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

FORMATS = ("csv", "parquet")


def parquet_sink(df: DataFrame, path: str, partition_by: Sequence[str] = (), dynamic: bool = False) -> None:
    """Write ``df`` as Parquet at ``path``, replacing it.

    With ``partition_by`` and ``dynamic=True`` only the partitions present in
    ``df`` are replaced and the others kept. Rows are first clustered by the
    partition columns so each partition is written by one task, not by every
    task (which would leave many small files per partition).
    """
    writer_df = df.repartition(*partition_by) if partition_by else df
    writer = writer_df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def csv_sink(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write ``df`` as delimited text with a header, replacing ``path``.

    Quotes inside values are doubled and blanks around values are kept, so
    the files read back unchanged.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def keyed_path(base_key: str, date: dt.date | dt.datetime, date_format: str, fmt: str) -> str:
    """Target path: a base key, the formatted date and the format's extension."""
    if fmt not in FORMATS:
        raise ValueError(f"unsupported target format {fmt!r}; use one of {FORMATS}")
    return f"{base_key}{date.strftime(date_format)}.{fmt}"


def keyed_sink(
    df: DataFrame, base_key: str, date: dt.date | dt.datetime, date_format: str = "%Y%m%d_%H%M%S", fmt: str = "parquet"
) -> str:
    """Write ``df`` under a base key plus a formatted date as CSV or Parquet.

    Returns the path written. Formats other than csv and parquet are rejected.
    """
    path = keyed_path(base_key, date, date_format, fmt)
    if fmt == "csv":
        csv_sink(df, path)
    else:
        parquet_sink(df, path)
    return path
