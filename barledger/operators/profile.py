"""Per-instrument and per-day profiles of trading activity."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barledger.operators.clean import drop_incomplete
from barledger.schema import CHANGE

ATTRIBUTES = ["Mnemonic", "SecurityDesc", "SecurityType", "Currency", "SecurityID"]


def instrument_activity(bars: DataFrame) -> DataFrame:
    """First and last date, trading days, rows, volume and files per instrument.

    Bars are first reduced to (ISIN, Date, file) in a partial aggregate, so
    the two distinct counts run over that small table, not over the bars.
    """
    cells = bars.groupBy("ISIN", "Date", "source_path").agg(
        F.count(F.lit(1)).alias("n"), F.sum("TradedVolume").alias("v")
    )
    return cells.groupBy("ISIN").agg(
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
        F.countDistinct("Date").alias("trading_days"),
        F.sum("n").cast("bigint").alias("bar_rows"),
        F.sum("v").cast("bigint").alias("total_volume"),
        F.countDistinct("source_path").alias("files"),
    )


def instrument_attributes(bars: DataFrame) -> DataFrame:
    """Descriptive attributes per instrument as last delivered.

    The latest row is the one with the latest ``landed_at``, then greatest
    Date, then greatest Time, then smallest ``source_path``. Bars are first
    reduced per (ISIN, file, landing time) to their latest (Date, Time) row;
    the final choice then ranks at most one row per file of each instrument.

    Spark sorts bars to find the latest. They are shuffled first, so that a task
    sorts one shuffle partition and not all that it scans.
    """
    delivery = ["ISIN", "source_path", "landed_at"]
    dealt = bars.select(*delivery, "Date", "Time", *ATTRIBUTES).repartition(*delivery)
    per_file = dealt.groupBy(*delivery).agg(
        F.max(F.struct("Date", "Time", *ATTRIBUTES)).alias("last")
    )
    w = Window.partitionBy("ISIN").orderBy(
        F.col("landed_at").desc_nulls_last(),
        F.col("last.Date").desc_nulls_last(),
        F.col("last.Time").desc_nulls_last(),
        F.col("source_path").asc(),
    )
    seen = Window.partitionBy("ISIN")
    return (
        per_file.withColumn("_rank", F.row_number().over(w))
        .withColumn("first_seen", F.min("landed_at").over(seen))
        .withColumn("last_seen", F.max("landed_at").over(seen))
        .where(F.col("_rank") == 1)
        .select("ISIN", *[F.col(f"last.{a}").alias(a) for a in ATTRIBUTES], "first_seen", "last_seen")
    )


def session_bounds(bars: DataFrame) -> DataFrame:
    """First and last bar time and bar count per instrument and day of clean bars."""
    return drop_incomplete(bars).groupBy("ISIN", "Date").agg(
        F.min("Time").alias("first_time"),
        F.max("Time").alias("last_time"),
        F.count(F.lit(1)).alias("bars"),
    )


def stale_instruments(bars: DataFrame, cutoff) -> DataFrame:
    """Instruments whose last bar is dated before ``cutoff``."""
    cut = cutoff if isinstance(cutoff, dt.date) else dt.date.fromisoformat(str(cutoff))
    return (
        bars.groupBy("ISIN")
        .agg(F.max("Date").alias("last_date"))
        .where(F.col("last_date") < F.lit(cut))
    )


def volume_leaders(report: DataFrame, top: int = 10) -> DataFrame:
    """Per day, the ``top`` instruments by traded volume (ties to the smaller ISIN).

    A rank filter over a window lets Spark keep only the top rows of each day
    in the map tasks before the shuffle.
    """
    w = Window.partitionBy("Date").orderBy(
        F.col("daily_traded_volume").desc_nulls_last(), F.col("ISIN").asc()
    )
    return (
        report.select("Date", "ISIN", "daily_traded_volume")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("Date", "rank", "ISIN", "daily_traded_volume")
    )


def market_breadth(report: DataFrame, change: str = CHANGE) -> DataFrame:
    """Per day: instruments that rose, fell, stayed flat or have no change, and volume."""
    c = F.col(change)

    def count_if(cond):
        return F.count(F.when(cond, F.lit(1))).alias

    return report.groupBy("Date").agg(
        F.count(F.lit(1)).alias("instruments"),
        count_if(c > 0)("advancers"),
        count_if(c < 0)("decliners"),
        count_if(c == 0)("unchanged"),
        count_if(c.isNull())("without_change"),
        F.sum("daily_traded_volume").cast("bigint").alias("total_volume"),
    )


def _day_quantiles(rows: DataFrame, value: str, count: str, levels: dict[str, float]) -> DataFrame:
    """Per day, the values whose share of values at or below them is nearest to each level.

    Where repeated values leave none within 0.01 + 1/n of a level, the least value
    whose share exceeds it is taken. Values are counted first, so a day costs as
    many rows as it has distinct values, however often they repeat.
    """
    day = Window.partitionBy("Date")
    up_to = day.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    shares = (
        rows.where(F.col(value).isNotNull())
        .groupBy("Date", value)
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("Date", value, F.sum("_n").over(up_to).alias("_rank"), F.sum("_n").over(day).alias("_all"))
    )

    def chosen(level: float) -> Column:
        off = F.abs(F.col("_rank") - level * F.col("_all"))
        near = F.min(F.when(off <= 0.01 * F.col("_all") + 1, F.struct(off.alias("off"), F.col(value).alias("value"))))
        above = F.min(F.when(F.col("_rank") > level * F.col("_all"), F.col(value)))
        return F.coalesce(near["value"], above)

    return shares.groupBy("Date").agg(
        F.max("_all").cast("bigint").alias(count), *[chosen(level).alias(name) for name, level in levels.items()]
    )


def approx_change_quantiles(report: DataFrame, change: str = CHANGE) -> DataFrame:
    """Per day, the 10th, 50th and 90th percentiles of percent changes."""
    return _day_quantiles(report, change, "n", {"p10": 0.1, "p50": 0.5, "p90": 0.9})


def approx_daily_instruments(bars: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day, an approximate distinct count of instruments (HyperLogLog++)."""
    return bars.groupBy("Date").agg(
        F.approx_count_distinct("ISIN", rsd).cast("bigint").alias("instruments")
    )


def approx_volume_quantiles(bars: DataFrame) -> DataFrame:
    """Per day, the median and 99th percentile of per-bar traded volume."""
    return _day_quantiles(bars, "TradedVolume", "bars", {"median_volume": 0.5, "p99_volume": 0.99})


def intraday_volume_curve(clean_bars: DataFrame) -> DataFrame:
    """Per instrument and hour, the mean share of a day's volume that is traded in that hour.

    Days without any volume are left out; an hour without a bar counts as a share of 0.
    Bars are reduced to one row per instrument, day and hour before anything else.
    """
    hour = F.substring_index("Time", ":", 1).cast("int").alias("hour")
    hourly = clean_bars.groupBy("ISIN", "Date", hour).agg(F.sum("TradedVolume").alias("volume"))
    days = (
        hourly.groupBy("ISIN", "Date")
        .agg(F.sum("volume").alias("total"), F.collect_list(F.struct("hour", "volume")).alias("hours"))
        .where("total <> 0")
    )
    counted = days.groupBy("ISIN").agg(F.count("*").alias("days"))
    shares = days.select("ISIN", "total", F.inline("hours")).groupBy("ISIN", "hour").agg(F.sum(F.col("volume") / F.col("total")).alias("shares"))
    return shares.join(counted, "ISIN").select("ISIN", "hour", "days", (F.col("shares") / F.col("days")).alias("mean_share"))
