"""Completeness checks, column selection and de-duplication of bars."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barledger.functions.numeric import is_missing
from barledger.schema import SOURCE_COLUMNS

# Roles a report needs from the source, with the names the source uses by default.
DEFAULT_ROLES = {
    "ISIN": "isin",
    "Date": "trade_date",
    "Time": "time",
    "StartPrice": "start_price",
    "MinPrice": "min_price",
    "MaxPrice": "max_price",
    "TradedVolume": "traded_volume",
}


def _checked_columns(df: DataFrame, columns: Sequence[str] | None) -> list[str]:
    # The source columns a frame carries; a frame narrowed and renamed by
    # select_source is checked on all of its columns.
    if columns is not None:
        return list(columns)
    return [c for c in SOURCE_COLUMNS if c in df.columns] or list(df.columns)


def _complete(df: DataFrame, columns: Sequence[str]) -> Column:
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    # One SQL text is much faster to build than an expression for each column.
    tests = ["true"]
    for c in columns:
        name = "`" + c.replace("`", "``") + "`"
        tests.append(f"{name} IS NOT NULL")
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            tests.append(f"NOT isnan({name})")
    return F.expr(" AND ".join(tests))


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with no null and no NaN in any of ``columns``.

    By default every source column is checked, even those a report never
    reads, so a bar with a missing Mnemonic is dropped. Run
    :func:`select_source` first to narrow the check to the selected columns.
    Empty strings and texts such as ``NA`` are values here; null tokens are
    resolved when files are read.
    """
    return df.where(_complete(df, _checked_columns(df, columns)))


def missing_columns(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Names of the null or NaN columns of a row, in column order, comma-joined.

    Null when nothing is missing.
    """
    cols = _checked_columns(df, columns)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    names = F.concat_ws(",", *[F.when(is_missing(c, types[c]), F.lit(c)) for c in cols])
    return F.nullif(names, F.lit(""))


def tag_completeness(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Add ``missing_columns`` (null for complete bars) in one pass over the bars."""
    return df.withColumn("missing_columns", missing_columns(df, columns))


def select_source(df: DataFrame, roles: Mapping[str, str] | None = None) -> DataFrame:
    """Keep the configured source columns and rename them to their roles.

    ``roles`` maps a source column to its role name, in output order. Other
    columns are dropped, so a later completeness check sees only these.
    """
    mapping = dict(roles or DEFAULT_ROLES)
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def copies_together(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with rows equal in ``columns`` in one partition, and their hash as ``_copy``.

    Group by ``_copy`` and ``columns`` afterwards: Spark then needs no other shuffle.
    Bars hardly ever repeat, so combining copies before the shuffle would only hold
    a scan task's whole input in memory. Here a task holds one shuffle partition.
    """
    return df.withColumn("_copy", F.xxhash64(*columns)).repartition("_copy")


def deduplicate_bars(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per group of bars equal in ``columns`` (the source columns).

    Nulls match nulls and NaN matches NaN. The kept copy carries the earliest
    ``landed_at`` and, among equal times, the smallest ``source_path``.
    """
    cols = list(columns) if columns is not None else list(SOURCE_COLUMNS)
    first = F.min(F.struct("landed_at", "source_path")).alias("_first")
    return copies_together(df, cols).groupBy("_copy", *cols).agg(first).select(
        *cols, "_first.source_path", "_first.landed_at"
    )


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows that occur two or more times, equal in every column, with ``copies``."""
    return (
        copies_together(df, df.columns)
        .groupBy("_copy", *df.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .drop("_copy")
    )
