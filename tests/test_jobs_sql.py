"""Every job over the tables against DuckDB SQL stating what it returns."""

import os

import pytest

from barledger import jobs
from barledger.compare import collect, diff
from barledger.expected_sql import DAILY_REPORT_SQL, LATE_FILES_SQL
from tests.conftest import duck_for

CASES = {
    "daily_report": DAILY_REPORT_SQL,
    "daily_ohlc": jobs.DAILY_OHLC_SQL,
    "daily_volume": jobs.DAILY_VOLUME_SQL,
    "opening_price": jobs.OPENING_PRICE_SQL,
    "closing_price": jobs.CLOSING_PRICE_SQL,
    "previous_close": jobs.PREVIOUS_CLOSE_SQL,
    "clustered_previous_close": jobs.CLUSTERED_PREVIOUS_CLOSE_SQL,
    "pct_change": jobs.PCT_CHANGE_SQL,
    "unusual_moves": jobs.UNUSUAL_MOVES_SQL,
    "market_beta": jobs.MARKET_BETA_SQL,
    "deepest_drawdowns": jobs.DEEPEST_DRAWDOWNS_SQL,
    "intraday_volume_curve": jobs.INTRADAY_VOLUME_CURVE_SQL,
    "instrument_catch_up": jobs.INSTRUMENT_CATCH_UP_SQL,
    "volume_restatement": jobs.VOLUME_RESTATEMENT_SQL,
    "round_numeric": jobs.ROUND_NUMERIC_SQL,
    "drop_incomplete": jobs.DROP_INCOMPLETE_SQL,
    "select_source": jobs.SELECT_SOURCE_SQL,
    "weekly_ohlc": jobs.WEEKLY_OHLC_SQL,
    "monthly_ohlc": jobs.MONTHLY_OHLC_SQL,
    "session_bounds": jobs.SESSION_BOUNDS_SQL,
    "volume_leaders": jobs.VOLUME_LEADERS_SQL,
    "market_breadth": jobs.MARKET_BREADTH_SQL,
    "forward_filled_closes": jobs.FORWARD_FILLED_CLOSES_SQL,
    "report_reconciliation": jobs.REPORT_RECONCILIATION_SQL,
    "deduplicated_bars": jobs.DEDUPLICATED_BARS_SQL,
    "duplicate_bars": jobs.DUPLICATE_BARS_SQL,
    "cross_file_duplicates": jobs.CROSS_FILE_DUPLICATES_SQL,
    "incomplete_bar_quarantine": jobs.INCOMPLETE_BAR_QUARANTINE_SQL,
    "bar_price_sanity": jobs.BAR_PRICE_SANITY_SQL,
    "off_calendar_bars": jobs.OFF_CALENDAR_BARS_SQL,
    "misfiled_bars": jobs.MISFILED_BARS_SQL,
    "file_quality_report": jobs.FILE_QUALITY_REPORT_SQL,
    "late_files": LATE_FILES_SQL,
    "late_dates_to_reprocess": jobs.LATE_DATES_TO_REPROCESS_SQL,
    "instrument_activity": jobs.INSTRUMENT_ACTIVITY_SQL,
    "instrument_attributes": jobs.INSTRUMENT_ATTRIBUTES_SQL,
    "stale_instruments": jobs.STALE_INSTRUMENTS_SQL,
    "instrument_gaps": jobs.INSTRUMENT_GAPS_SQL,
    "instrument_resume_dates": jobs.INSTRUMENT_RESUME_DATES_SQL,
    "processed_dates": jobs.PROCESSED_DATES_SQL,
    "missing_dates": jobs.MISSING_DATES_SQL,
    "resume_date": jobs.RESUME_DATE_SQL,
    "pending_dates": jobs.PENDING_DATES_SQL,
    "shift_dates": jobs.SHIFT_DATES_SQL,
    "ledger_compact": jobs.LEDGER_COMPACT_SQL,
    "filter_from_date": jobs.FILTER_FROM_DATE_SQL,
    "project_report": jobs.PROJECT_REPORT_SQL,
    "sort_report": jobs.SORT_REPORT_SQL,
    "report_export": jobs.REPORT_EXPORT_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, folder, name):
    tables = os.path.join(data_dir, folder)
    df = getattr(jobs, name)(spark, tables)
    expected = duck_for(tables).execute(CASES[name])
    assert [c[0] for c in expected.description] == df.columns
    problem = diff(collect(df), expected.fetchall())
    assert problem is None, problem


def test_sort_report_order(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    got = [(r["ISIN"], r["Date"]) for r in jobs.sort_report(spark, tables).collect()]
    assert got == sorted(got)


@pytest.mark.parametrize(
    "name", ["daily_report", "ledger_compact", "late_files", "shift_dates", "instrument_attributes", "pct_change"]
)
def test_results_do_not_depend_on_session_settings(spark, data_dir, name):
    tables = os.path.join(data_dir, "sf0.001")
    saved = {k: spark.conf.get(k) for k in ("spark.sql.ansi.enabled", "spark.sql.session.timeZone")}
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = collect(getattr(jobs, name)(spark, tables))
    finally:
        for key, value in saved.items():
            spark.conf.set(key, value)
    problem = diff(rows, duck_for(tables).execute(CASES[name]).fetchall())
    assert problem is None, problem
