"""Per-day quantiles and distinct counts stay within their stated error."""

import os

import numpy as np
import pytest

from barledger import jobs
from barledger.schema import CHANGE


def _rank_ok(values: np.ndarray, estimate: float, level: float) -> bool:
    # Repeated values can leave none near the level; then the next higher one counts.
    found = np.unique(values)
    shares = np.searchsorted(np.sort(values), found, side="right") / len(values)
    near = found[np.abs(shares - level) <= 0.01 + 1 / len(values) + 1e-12]
    return estimate in (near if len(near) else found[shares > level][:1])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_change_quantiles(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    report = jobs.daily_report(spark, tables).toPandas()
    got = jobs.approx_change_quantiles(spark, tables).toPandas()
    for _, row in got.iterrows():
        values = report.loc[(report["Date"] == row["Date"]) & report[CHANGE].notna(), CHANGE].to_numpy()
        assert row["n"] == len(values)
        for col, level in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            assert _rank_ok(values, row[col], level)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_volume_quantiles_and_distinct_instruments(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    bars = spark.read.parquet(os.path.join(tables, "bars.parquet")).select("Date", "ISIN", "TradedVolume").toPandas()
    vols = jobs.approx_volume_quantiles(spark, tables).toPandas()
    for _, row in vols.iterrows():
        values = bars.loc[(bars["Date"] == row["Date"]) & bars["TradedVolume"].notna(), "TradedVolume"].to_numpy()
        assert row["bars"] == len(values)
        assert _rank_ok(values, row["median_volume"], 0.5)
        assert _rank_ok(values, row["p99_volume"], 0.99)
    counts = jobs.approx_daily_instruments(spark, tables).toPandas()
    exact = bars.groupby("Date")["ISIN"].nunique()
    for _, row in counts.iterrows():
        assert abs(row["instruments"] - exact[row["Date"]]) <= 0.05 * exact[row["Date"]]
