"""Date column expressions: strict parsing, shifting, spines and folder dates."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A folder name ends with the date it holds, e.g. ``2024-09-05`` or
# ``resend_2024-09-05``; the folder is the part of a relative path before the
# first slash.
FOLDER_DATE_PATTERN = r"^[^/]*(\d{4}-\d{2}-\d{2})/"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def checked(parsed: Column, raw: Column, message: str) -> Column:
    """Fail the job when ``raw`` holds a value that ``parsed`` could not read.

    Parsers return null on bad input when ANSI mode is off and raise when it is
    on; wrapping them here gives the same failure in both modes.
    """
    return F.when(
        parsed.isNull() & raw.isNotNull(),
        F.raise_error(F.concat(F.lit(message + ": "), raw.cast("string"))),
    ).otherwise(parsed)


def parse_date(col: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse text as a date with a Spark datetime pattern; bad text fails the job."""
    raw = _col(col)
    return checked(F.try_to_date(raw, fmt), raw, f"not a date in format {fmt}")


def parse_processing_time(col: Column | str) -> Column:
    """Parse a ledger processing stamp as ``timestamp_ntz``.

    Stamps are ``yyyy-MM-dd HH:mm:ss``; older rows hold only ``yyyy-MM-dd``,
    which means midnight of that day. Anything else fails the job.
    """
    raw = _col(col)
    full = F.when(
        raw.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.concat(raw, F.lit(" 00:00:00"))
    ).otherwise(raw)
    well_formed = full.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    parsed = F.when(
        well_formed, F.to_timestamp_ntz(full, F.lit("yyyy-MM-dd HH:mm:ss"))
    )
    return checked(parsed, raw, "not a processing time")


def shift_date_text(
    col: Column | str, fmt: str, days: int, default: dt.date | str | None = None
) -> Column:
    """Parse date text with ``fmt``, go back ``days`` days and format it again.

    A null value uses ``default`` instead (today when no default is given); a
    value the format rejects fails the job.
    """
    raw = _col(col)
    if default is None:
        fallback = F.current_date()
    else:
        fallback = F.lit(dt.date.fromisoformat(str(default)))
    parsed = F.coalesce(parse_date(raw, fmt), fallback)
    return F.date_format(F.date_sub(parsed, days), fmt)


def date_spine(start: Column | str, end: Column | str) -> Column:
    """Every calendar day from ``start`` through ``end`` as an exploded column.

    Reversed bounds give no rows (``sequence`` alone would count backwards).
    """
    s, e = _col(start), _col(end)
    return F.explode(F.when(s <= e, F.sequence(s, e)))


def is_weekday(col: Column | str) -> Column:
    """True from Monday to Friday."""
    return ~F.dayofweek(_col(col)).isin(1, 7)


def week_start(col: Column | str) -> Column:
    """The Monday on or before a date (weeks run Monday to Sunday)."""
    return F.date_trunc("week", _col(col)).cast("date")


def folder_date(path: Column | str) -> Column:
    """The date that ends the folder name of a path relative to the source root."""
    text = F.regexp_extract(_col(path), FOLDER_DATE_PATTERN, 1)
    return F.try_to_date(F.nullif(text, F.lit("")), "yyyy-MM-dd")
