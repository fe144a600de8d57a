"""Small builders shared by the tests."""

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from barledger.schema import BAR_SCHEMA

D = dt.date.fromisoformat


def bars_frame(spark: SparkSession, rows) -> DataFrame:
    """Bars from tuples (ISIN, Date, Time, Start, Max, Min, Volume, Mnemonic).

    The other columns get fixed made-up values; the file is one per day.
    """
    full = []
    for isin, day, time, start, high, low, volume, mnemonic in rows:
        full.append(
            (
                isin,
                mnemonic,
                "MADE-UP DESC",
                "Common stock",
                "EUR",
                1,
                D(day),
                time,
                start,
                high,
                low,
                start,
                volume,
                1,
                f"{day}/{day}_bars.csv",
                dt.datetime.fromisoformat(f"{day} 18:00:00"),
            )
        )
    return spark.createDataFrame(full, BAR_SCHEMA)


def write_text(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path
