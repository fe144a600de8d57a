"""Daily aggregation of bars and the daily price report.

Within an instrument and day, bars are ordered by ``Time`` (zero-padded text)
and then by ``StartPrice``. The opening price is the first bar's start price
and the closing price the last bar's start price (not its end price).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barledger.functions.numeric import pct_change, round2
from barledger.operators.clean import drop_incomplete
from barledger.schema import CHANGE, REPORT_COLUMNS

DAY = ["ISIN", "Date"]

DAILY_COLUMNS = [
    "ISIN",
    "Date",
    "opening_price",
    "closing_price",
    "minimum_price",
    "maximum_price",
    "daily_traded_volume",
]


def daily_aggregate(bars: DataFrame, volume: str | None = "TradedVolume") -> DataFrame:
    """Unrounded open, close, low, high and volume per (ISIN, Date).

    Expects clean bars. One aggregate does it all: the first and last bar come
    from the least and greatest ``(Time, StartPrice)`` pair, so no window and
    no sort of the raw bars is needed, and partial aggregation collapses each
    hot instrument-day inside the map tasks before the shuffle.
    """
    aggs = [
        F.min(F.struct("Time", "StartPrice")).getField("StartPrice").alias("opening_price"),
        F.max(F.struct("Time", "StartPrice")).getField("StartPrice").alias("closing_price"),
        F.min("MinPrice").alias("minimum_price"),
        F.max("MaxPrice").alias("maximum_price"),
    ]
    if volume:
        aggs.append(F.sum(volume).cast("bigint").alias("daily_traded_volume"))
    return bars.groupBy(*DAY).agg(*aggs)


def partial_days(bars: DataFrame, *by: str) -> DataFrame:
    """What each part of the clean bars (a file, a folder, a landing) brings to an instrument's day.

    One row per (ISIN, Date) and ``by``. Such rows can be kept and combined later:
    the day's values follow from its least and greatest parts and their sum.
    """
    bar = F.struct("Time", "StartPrice")
    return bars.groupBy(*DAY, *by).agg(
        F.min(bar).alias("first_bar"),
        F.max(bar).alias("last_bar"),
        F.min("MinPrice").alias("minimum_price"),
        F.max("MaxPrice").alias("maximum_price"),
        F.sum("TradedVolume").cast("bigint").alias("daily_traded_volume"),
    )


def combined_parts() -> dict[str, Column]:
    """The unrounded daily values of several :func:`partial_days` rows, as aggregates over them."""
    return {
        "opening_price": F.min("first_bar"),
        "closing_price": F.max("last_bar"),
        "minimum_price": F.min("minimum_price"),
        "maximum_price": F.max("maximum_price"),
        "daily_traded_volume": F.sum("daily_traded_volume"),
    }


def start_prices(df: DataFrame) -> DataFrame:
    """Opening and closing price of combined parts, which are whole bars until then."""
    return df.withColumns({c: F.col(c).getField("StartPrice") for c in ("opening_price", "closing_price")})


def daily_volume(bars: DataFrame, volume: str = "TradedVolume") -> DataFrame:
    """Total traded volume per (ISIN, Date); repeated bars count each time."""
    return bars.groupBy(*DAY).agg(F.sum(volume).cast("bigint").alias("daily_traded_volume"))


def with_previous_close(
    daily: DataFrame, close: str = "closing_price", out: str = "previous_closing_price"
) -> DataFrame:
    """Add the close of the instrument's previous row, however many days back.

    The window is over daily rows, so each partition holds at most one row per
    trading day of one instrument, however many bars the instrument has.
    """
    w = Window.partitionBy("ISIN").orderBy("Date")
    return daily.withColumn(out, F.lag(close).over(w))


def attach_day_price(bars: DataFrame, which: str) -> DataFrame:
    """Attach the day's opening (``which='open'``) or closing price to each bar.

    The daily price comes from an aggregate joined back on instrument and day. A
    window would have to move every bar of a hot instrument-day to one task. The
    join key is one struct, so that the daily side gets a shuffle of its own;
    only then can adaptive execution split a skewed side.
    """
    if which == "open":
        agg = F.min(F.struct("Time", "StartPrice")).getField("StartPrice").alias("opening_price")
    elif which == "close":
        agg = F.max(F.struct("Time", "StartPrice")).getField("StartPrice").alias("closing_price")
    else:
        raise ValueError(f"which must be 'open' or 'close', not {which!r}")
    # Spark sorts bars to find a first or last one. After the shuffle a task sorts its share
    # of the days; before it, it would sort all that it scans.
    day_price = bars.select(*DAY, "Time", "StartPrice").repartition(*DAY).groupBy(*DAY).agg(agg)
    price = day_price.columns[-1]
    keyed = day_price.select(F.struct(*DAY).alias("_day"), price)
    joined = bars.join(keyed, F.struct(*[bars[c] for c in DAY]) == F.col("_day"))
    return joined.select(*DAY, *[c for c in bars.columns if c not in DAY], price)


def round_prices(df: DataFrame, columns) -> DataFrame:
    """Round the given double columns to two decimals (see :func:`round2`)."""
    return df.withColumns({c: round2(c) for c in columns})


def report_from_daily(daily: DataFrame, previous: str = "previous_closing_price") -> DataFrame:
    """Round daily aggregates that carry a previous close into report rows.

    The change is computed on unrounded closes and rounded last.
    """
    return daily.select(
        "ISIN",
        "Date",
        round2("opening_price").alias("opening_price_eur"),
        round2("closing_price").alias("closing_price_eur"),
        round2("minimum_price").alias("minimum_price_eur"),
        round2("maximum_price").alias("maximum_price_eur"),
        F.col("daily_traded_volume"),
        round2(pct_change("closing_price", previous)).alias(CHANGE),
    )


def daily_report(bars: DataFrame, volume: str = "TradedVolume") -> DataFrame:
    """The daily report: one rounded row per instrument and day of clean bars.

    Columns: ISIN, Date, opening/closing/minimum/maximum_price_eur,
    daily_traded_volume and ``change_prev_closing_%``, the percent change
    against the previous row's unrounded close (null on an instrument's first
    day and after a zero close).

    Plan: scan -> completeness filter -> partial aggregate -> shuffle on
    (ISIN, Date) -> final aggregate -> shuffle of daily rows on ISIN -> lag.
    The second shuffle moves daily rows, not bars.
    """
    daily = daily_aggregate(drop_incomplete(bars), volume)
    return report_from_daily(with_previous_close(daily)).select(*REPORT_COLUMNS)

