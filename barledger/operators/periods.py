"""Weekly and monthly price summaries rolled up from daily aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barledger.functions.dates import week_start
from barledger.functions.numeric import round2
from barledger.operators.clean import drop_incomplete
from barledger.operators.daily import daily_aggregate


def rollup_daily(daily: DataFrame, period: Column, period_name: str) -> DataFrame:
    """Roll unrounded daily rows up to one row per (ISIN, period).

    Bars of a period are ordered by Date, Time and StartPrice, so the period's
    first bar is the first bar of its earliest day: the period open is that
    day's open and the period close the latest day's close. Dates are unique
    within (ISIN, period) here, so ``min_by``/``max_by`` on the date are exact.
    """
    return (
        daily.withColumn(period_name, period)
        .groupBy("ISIN", period_name)
        .agg(
            F.min_by("opening_price", "Date").alias("opening_price"),
            F.max_by("closing_price", "Date").alias("closing_price"),
            F.min("minimum_price").alias("minimum_price"),
            F.max("maximum_price").alias("maximum_price"),
            F.sum("daily_traded_volume").cast("bigint").alias("traded_volume"),
            F.count(F.lit(1)).alias("trading_days"),
        )
        .select(
            "ISIN",
            period_name,
            round2("opening_price").alias("opening_price_eur"),
            round2("closing_price").alias("closing_price_eur"),
            round2("minimum_price").alias("minimum_price_eur"),
            round2("maximum_price").alias("maximum_price_eur"),
            "traded_volume",
            "trading_days",
        )
    )


def weekly_ohlc(bars: DataFrame) -> DataFrame:
    """Weekly (Monday to Sunday) open, close, low, high and volume per instrument."""
    daily = daily_aggregate(drop_incomplete(bars))
    return rollup_daily(daily, week_start("Date"), "week_start")


def monthly_ohlc(bars: DataFrame) -> DataFrame:
    """Calendar-month open, close, low, high and volume per instrument."""
    daily = daily_aggregate(drop_incomplete(bars))
    return rollup_daily(daily, F.trunc("Date", "month"), "month_start")
