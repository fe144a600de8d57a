"""Catching up each instrument from its own first missing report date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barledger.plans import last_close
from barledger.plans.incremental import report_rows
from barledger.schema import STORED_REPORT_COLUMNS


def catch_up_instruments(daily: DataFrame, stored: DataFrame) -> DataFrame:
    """The stored report after every instrument's rows were rebuilt from its resume date on.

    The resume date is the first day of ``daily`` (unrounded daily values) that
    ``stored`` lacks. Instruments without one keep their rows, so a second run changes
    nothing. The first change is taken against the latest stored close before it.
    """
    missing = daily.join(stored.select("ISIN", "Date"), ["ISIN", "Date"], "left_anti")
    resume = missing.groupBy("ISIN").agg(F.min("Date").alias("resume_date"))
    kept = stored.join(resume, "ISIN", "left").where("resume_date is null or Date < resume_date")
    pending = daily.join(resume, "ISIN").where("Date >= resume_date").drop("resume_date")
    closes = kept.where("resume_date is not null").select("ISIN", "Date", F.col("closing_price_eur").alias("close"), F.lit(1).alias("rank"))
    seeds = last_close.latest(closes).select("ISIN", "Date", F.col("close").alias("closing_price"))
    return kept.select(*STORED_REPORT_COLUMNS).unionByName(report_rows(pending, seeds).select(*STORED_REPORT_COLUMNS))
