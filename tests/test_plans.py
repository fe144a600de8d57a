"""Physical plan shape of the flagship report."""

import os

import pytest

from barledger import jobs


def test_daily_report_plan(spark, data_dir):
    df = jobs.daily_report(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange hashpartitioning") <= 2
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    # The completeness filter reaches the scan.
    assert "PushedFilters: [IsNotNull(ISIN)" in plan


def test_filter_prunes_report_columns(spark, data_dir):
    df = jobs.filter_from_date(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(Date,2024-08-26)" in plan


@pytest.mark.parametrize(
    "name", ["forward_filled_closes", "instrument_gaps", "instrument_resume_dates", "late_dates_to_reprocess"]
)
def test_bars_are_scanned_once(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("bars.parquet") == 1


@pytest.mark.parametrize("name", ["duplicate_bars", "volume_restatement", "file_quality_report"])
def test_bars_are_grouped_after_one_shuffle(spark, data_dir, name):
    """A scan task never holds its input in a table of groups, and copies meet in one shuffle."""
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    shuffle = plan.index("Exchange hashpartitioning(_copy")
    assert plan.count("Exchange hashpartitioning(_copy") == 1
    assert "Aggregate" not in plan[shuffle:].split("FileScan")[0]
    assert "Exchange hashpartitioning(ISIN#" not in plan[shuffle:]


@pytest.mark.parametrize("name", ["closing_price", "opening_price", "instrument_attributes"])
def test_bars_are_sorted_after_the_shuffle(spark, data_dir, name):
    """First and last bars take a sort, which a scan task must not do over all that it reads."""
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" in plan[plan.rindex("SortAggregate") :]
