"""Operators on stored report rows: filter, rename, order, merge and compare."""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barledger.schema import CHANGE, CHANGE_STORED, STORED_REPORT_COLUMNS

KEY = ["ISIN", "Date"]

# Default target names of the report's columns.
TARGET_NAMES = {
    "ISIN": "isin",
    "Date": "trade_date",
    "opening_price_eur": "open_eur",
    "closing_price_eur": "close_eur",
    "minimum_price_eur": "low_eur",
    "maximum_price_eur": "high_eur",
    "daily_traded_volume": "volume",
    CHANGE_STORED: "change_pct",
}

COMPARED = [
    "opening_price_eur",
    "closing_price_eur",
    "minimum_price_eur",
    "maximum_price_eur",
    "daily_traded_volume",
    CHANGE,
]


def filter_from_date(report: DataFrame, from_date, column: str = "Date") -> DataFrame:
    """Rows dated on or after ``from_date``; on a Date-partitioned store this prunes files."""
    d = from_date if isinstance(from_date, dt.date) else dt.date.fromisoformat(str(from_date))
    return report.where(F.col(column) >= F.lit(d))


def project_report(report: DataFrame, names: Mapping[str, str] | None = None) -> DataFrame:
    """Keep the mapped columns only, renamed to their target names, in map order."""
    mapping = dict(names or TARGET_NAMES)
    return report.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])


def sort_report(report: DataFrame) -> DataFrame:
    """Order by ISIN (binary order) and Date; a range-partitioned global sort."""
    return report.orderBy(F.col("ISIN").asc(), F.col("Date").asc())


def to_stored(report: DataFrame) -> DataFrame:
    """Computed report rows in stored form (the change column without a percent sign)."""
    return report.withColumnRenamed(CHANGE, CHANGE_STORED).select(*STORED_REPORT_COLUMNS)


def mark_revised(report: DataFrame, before: DataFrame) -> DataFrame:
    """``report`` with ``revised``: whether ``before`` lacks the row or has another value in it (null equals null)."""
    values = F.struct(*[F.col(c) for c in report.columns if c not in KEY])
    old = before.select(*KEY, values.alias("_before"))
    return report.join(old, KEY, "left").select(*report.columns, (~values.eqNullSafe(F.col("_before"))).alias("revised"))


def _same(a: Column, b: Column) -> Column:
    # Null equals null, NaN equals NaN (Spark semantics) and a stored NaN
    # equals a computed null.
    return a.eqNullSafe(b) | (a.isNull() & F.isnan(b)) | (F.isnan(a) & b.isNull())


def reconcile(computed: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare computed and stored report rows on the keys both hold.

    ``status`` is ``same`` or ``different``; ``diff_columns`` lists the
    differing columns by their computed names, comma-joined (null when same).
    """
    s = stored.withColumnRenamed(CHANGE_STORED, CHANGE)
    a = computed.select(*KEY, *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(COMPARED)])
    b = s.select(*KEY, *[F.col(f"`{c}`").alias(f"s{i}") for i, c in enumerate(COMPARED)])
    joined = a.join(b, KEY, "inner")
    diffs = F.concat_ws(
        ",",
        *[
            F.when(~_same(F.col(f"c{i}"), F.col(f"s{i}").cast(_cast_of(c))), F.lit(c))
            for i, c in enumerate(COMPARED)
        ],
    )
    diff = F.nullif(diffs, F.lit(""))
    return joined.select(
        *KEY,
        F.when(diff.isNull(), F.lit("same")).otherwise(F.lit("different")).alias("status"),
        diff.alias("diff_columns"),
    )


def _cast_of(column: str) -> str:
    return "bigint" if column == "daily_traded_volume" else "double"
