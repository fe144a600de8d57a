"""Ready-made jobs over a folder of tables: ``bars``, ``ledger``, ``report_store``.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame; parameters
that a scheduler would pass (dates, cut-offs, names) have keyword defaults.
"""

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barledger.expected_sql import (
    CLEAN_BARS_SQL,
    DAILY_REPORT_SQL,
    DAILY_SQL,
    FOLDER_DATE_SQL,
    LATE_FILES_SQL,
    PROCESSING_TIME_SQL,
    missing,
    nan,
    round2,
)
from barledger.operators import calendar, clean, daily, moves, periods, profile, quality, report
from barledger.plans import quality as bar_jobs
from barledger.plans.instruments import catch_up_instruments
from barledger.session import new_run_dir
from barledger.sources import clustered
from barledger.schema import PRICE_COLUMNS, SOURCE_SCHEMA
from barledger.tables import load

FIRST_DATE = dt.date(2024, 9, 2)
END_DATE = dt.date(2024, 12, 31)


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "bars")


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "ledger")


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "report_store")


# --- daily report and its parts -------------------------------------------------

def daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily report over all bars."""
    return daily.daily_report(_bars(spark, tables_dir))


def daily_ohlc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded open, close, low and high per instrument and day of clean bars."""
    d = daily.daily_aggregate(clean.drop_incomplete(_bars(spark, tables_dir)), volume=None)
    return d.select("ISIN", "Date", "opening_price", "closing_price", "minimum_price", "maximum_price")


# Unrounded daily open, close, low and high of clean bars.
DAILY_OHLC_SQL = f"""
SELECT ISIN, "Date", opening_price, closing_price, minimum_price, maximum_price FROM ({DAILY_SQL})
"""


def daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total traded volume per instrument and day of clean bars."""
    return daily.daily_volume(clean.drop_incomplete(_bars(spark, tables_dir)))


# Daily traded volume of clean bars.
DAILY_VOLUME_SQL = f"""SELECT ISIN, "Date", daily_traded_volume FROM ({DAILY_SQL})"""


def opening_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean bar with its day's opening price."""
    bars = clean.drop_incomplete(_bars(spark, tables_dir)).select(
        "ISIN", "Date", "Time", "StartPrice", "source_path"
    )
    return daily.attach_day_price(bars, "open").select(
        "ISIN", "Date", "Time", "StartPrice", "source_path", "opening_price"
    )


# Clean bars with their day's opening price.
OPENING_PRICE_SQL = f"""
SELECT b.ISIN, b."Date", b."Time", b.StartPrice, b.source_path, d.opening_price
FROM ({CLEAN_BARS_SQL}) b JOIN ({DAILY_SQL}) d ON b.ISIN = d.ISIN AND b."Date" = d."Date"
"""


def closing_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean bar with its day's closing price (the last bar's start price)."""
    bars = clean.drop_incomplete(_bars(spark, tables_dir)).select(
        "ISIN", "Date", "Time", "StartPrice", "source_path"
    )
    return daily.attach_day_price(bars, "close").select(
        "ISIN", "Date", "Time", "StartPrice", "source_path", "closing_price"
    )


# Clean bars with their day's closing price.
CLOSING_PRICE_SQL = f"""
SELECT b.ISIN, b."Date", b."Time", b.StartPrice, b.source_path, d.closing_price
FROM ({CLEAN_BARS_SQL}) b JOIN ({DAILY_SQL}) d ON b.ISIN = d.ISIN AND b."Date" = d."Date"
"""


def previous_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each instrument-day's unrounded close and the previous trading row's close."""
    d = daily.daily_aggregate(clean.drop_incomplete(_bars(spark, tables_dir)), volume=None)
    return daily.with_previous_close(d).select("ISIN", "Date", "closing_price", "previous_closing_price")


# Daily close and the previous trading row's close.
PREVIOUS_CLOSE_SQL = f"""
SELECT ISIN, "Date", closing_price,
       lag(closing_price) OVER (PARTITION BY ISIN ORDER BY "Date") AS previous_closing_price
FROM ({DAILY_SQL})
"""


def pct_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded percent change of each daily close against the previous close."""
    from barledger.functions.numeric import pct_change as change

    d = daily.daily_aggregate(clean.drop_incomplete(_bars(spark, tables_dir)), volume=None)
    return daily.with_previous_close(d).select(
        "ISIN", "Date", change("closing_price", "previous_closing_price").alias("change_pct")
    )


# Unrounded percent change of the daily close; null after a zero close.
PCT_CHANGE_SQL = f"""
SELECT ISIN, "Date", (closing_price - p) / nullif(p, 0) * 100 AS change_pct
FROM (SELECT *, lag(closing_price) OVER (PARTITION BY ISIN ORDER BY "Date") AS p FROM ({DAILY_SQL}))
"""


def unusual_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which an instrument moved far outside its own recent range."""
    return moves.unusual_moves(pct_change(spark, tables_dir))


# Changes over three sample deviations from the mean of the 20 before.
UNUSUAL_MOVES_SQL = f"""
SELECT ISIN, "Date", change_pct, mean_change, sd_change FROM (
  SELECT *, avg(change_pct) OVER w AS mean_change, stddev_samp(change_pct) OVER w AS sd_change,
         count(*) OVER w AS n, min(change_pct) OVER w < max(change_pct) OVER w AS varied
  FROM ({PCT_CHANGE_SQL}) WHERE change_pct IS NOT NULL
  WINDOW w AS (PARTITION BY ISIN ORDER BY "Date" ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
) WHERE n = 20 AND varied AND abs(change_pct - mean_change) > 3 * sd_change
"""


def market_beta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each instrument's daily changes follow the whole market."""
    return moves.market_beta(pct_change(spark, tables_dir))


# Beta and correlation against the mean change of each day.
MARKET_BETA_SQL = f"""
WITH c AS (SELECT * FROM ({PCT_CHANGE_SQL}) WHERE change_pct IS NOT NULL),
m AS (SELECT "Date", avg(change_pct) AS market FROM c GROUP BY 1)
SELECT ISIN, count(*) AS days,
       CASE WHEN min(market) < max(market) THEN covar_pop(change_pct, market) / var_pop(market) END AS beta,
       CASE WHEN min(market) < max(market) AND min(change_pct) < max(change_pct)
            THEN corr(change_pct, market) END AS correlation
FROM c JOIN m USING ("Date") GROUP BY 1 HAVING count(*) >= 2
"""


def round_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar with its four prices rounded the way the report rounds."""
    bars = _bars(spark, tables_dir).select("ISIN", "Date", "Time", *PRICE_COLUMNS)
    return daily.round_prices(bars, PRICE_COLUMNS)


# Bars with rounded prices.
ROUND_NUMERIC_SQL = f"""
SELECT ISIN, "Date", "Time", {round2("StartPrice")} AS StartPrice, {round2("MaxPrice")} AS MaxPrice,
       {round2("MinPrice")} AS MinPrice, {round2("EndPrice")} AS EndPrice
FROM bars
"""


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars with no null or NaN in any source column."""
    return clean.drop_incomplete(_bars(spark, tables_dir))


# Complete bars.
DROP_INCOMPLETE_SQL = CLEAN_BARS_SQL


def select_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars narrowed to the configured source columns, renamed to their roles."""
    return clean.select_source(_bars(spark, tables_dir))


# Bars narrowed to the default roles.
SELECT_SOURCE_SQL = """
SELECT ISIN AS isin, "Date" AS trade_date, "Time" AS time, StartPrice AS start_price,
       MinPrice AS min_price, MaxPrice AS max_price, TradedVolume AS traded_volume
FROM bars
"""


def weekly_ohlc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly open, close, low, high and volume per instrument."""
    return periods.weekly_ohlc(_bars(spark, tables_dir))


_PERIOD_SQL = """
SELECT ISIN, {period} AS {name},
       {o} AS opening_price_eur, {c} AS closing_price_eur,
       {lo} AS minimum_price_eur, {hi} AS maximum_price_eur,
       sum(TradedVolume)::BIGINT AS traded_volume, count(DISTINCT "Date") AS trading_days
FROM ({clean}) GROUP BY 1, 2
"""
_PERIOD_PARTS = dict(
    o=round2('arg_min(StartPrice, ("Date", "Time", StartPrice))'),
    c=round2('arg_max(StartPrice, ("Date", "Time", StartPrice))'),
    lo=round2("min(MinPrice)"),
    hi=round2("max(MaxPrice)"),
    clean=CLEAN_BARS_SQL,
)
# Weekly (Monday to Sunday) summaries of clean bars.
WEEKLY_OHLC_SQL = _PERIOD_SQL.format(period="date_trunc('week', \"Date\")::DATE", name="week_start", **_PERIOD_PARTS)


def monthly_ohlc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly open, close, low, high and volume per instrument."""
    return periods.monthly_ohlc(_bars(spark, tables_dir))


# Calendar-month summaries of clean bars.
MONTHLY_OHLC_SQL = _PERIOD_SQL.format(period="date_trunc('month', \"Date\")::DATE", name="month_start", **_PERIOD_PARTS)


def session_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last bar time and bar count per instrument and day."""
    return profile.session_bounds(_bars(spark, tables_dir))


# First and last bar time and bar count per instrument and day.
SESSION_BOUNDS_SQL = f"""
SELECT ISIN, "Date", min("Time") AS first_time, max("Time") AS last_time, count(*) AS bars
FROM ({CLEAN_BARS_SQL}) GROUP BY 1, 2
"""


# --- reports derived from the daily report --------------------------------------

def volume_leaders(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """Per day, the instruments with the highest traded volume."""
    return profile.volume_leaders(daily.daily_report(_bars(spark, tables_dir)), top)


# Top ten instruments by daily volume per day.
VOLUME_LEADERS_SQL = f"""
SELECT "Date", rank::INTEGER AS rank, ISIN, daily_traded_volume FROM (
  SELECT *, row_number() OVER (PARTITION BY "Date" ORDER BY daily_traded_volume DESC NULLS LAST, ISIN) AS rank
  FROM ({DAILY_REPORT_SQL})
) WHERE rank <= 10
"""


def market_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, instruments up, down, flat or without change, and total volume."""
    return profile.market_breadth(daily.daily_report(_bars(spark, tables_dir)))


# Advancers, decliners, unchanged and volume per day.
MARKET_BREADTH_SQL = f"""
SELECT "Date", count(*) AS instruments,
       count(*) FILTER (WHERE c > 0) AS advancers, count(*) FILTER (WHERE c < 0) AS decliners,
       count(*) FILTER (WHERE c = 0) AS unchanged, count(*) FILTER (WHERE c IS NULL) AS without_change,
       sum(daily_traded_volume)::BIGINT AS total_volume
FROM (SELECT *, "change_prev_closing_%" AS c FROM ({DAILY_REPORT_SQL})) GROUP BY 1
"""


def forward_filled_closes(spark: SparkSession, tables_dir: str, end=dt.date(2024, 12, 30)) -> DataFrame:
    """Gap-free weekday closes per instrument, carrying the last known close."""
    return calendar.forward_filled_closes(daily.daily_report(_bars(spark, tables_dir)), end)


# Weekday close series per instrument, carried over days without a row.
FORWARD_FILLED_CLOSES_SQL = f"""
WITH r AS (SELECT ISIN, "Date", closing_price_eur FROM ({DAILY_REPORT_SQL})),
spine AS (
  SELECT f.ISIN, g.d::DATE AS "Date"
  FROM (SELECT ISIN, min("Date") AS lo FROM r GROUP BY 1) f,
       generate_series(f.lo, DATE '2024-12-30', INTERVAL 1 DAY) g(d)
  WHERE dayofweek(g.d) NOT IN (0, 6)
)
SELECT s.ISIN, s."Date", r.closing_price_eur, r."Date" <> s."Date" AS filled
FROM spine s ASOF LEFT JOIN r ON s.ISIN = r.ISIN AND s."Date" >= r."Date"
"""


def approx_change_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, approximate 10th, 50th and 90th percentiles of percent changes."""
    return profile.approx_change_quantiles(daily.daily_report(_bars(spark, tables_dir)))


def approx_daily_instruments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, an approximate count of distinct instruments."""
    return profile.approx_daily_instruments(_bars(spark, tables_dir))


def approx_volume_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, approximate median and 99th percentile of per-bar volume."""
    return profile.approx_volume_quantiles(_bars(spark, tables_dir))


def report_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recomputed report against the stored report on shared keys."""
    computed = daily.daily_report(_bars(spark, tables_dir))
    return report.reconcile(computed, _store(spark, tables_dir))


_SAME = "(({a} IS NOT DISTINCT FROM {b}) OR ({a} IS NULL AND isnan({b}::DOUBLE)) OR (isnan({a}::DOUBLE) AND {b} IS NULL))"
_COMPARED = [
    ("opening_price_eur", "opening_price_eur"),
    ("closing_price_eur", "closing_price_eur"),
    ("minimum_price_eur", "minimum_price_eur"),
    ("maximum_price_eur", "maximum_price_eur"),
    ("daily_traded_volume", "daily_traded_volume"),
    ("change_prev_closing_%", "change_prev_closing_pct"),
]
# Recomputed against stored report rows on shared keys.
REPORT_RECONCILIATION_SQL = f"""
SELECT ISIN, "Date", CASE WHEN d IS NULL THEN 'same' ELSE 'different' END AS status, d AS diff_columns
FROM (
  SELECT c.ISIN, c."Date", nullif(concat_ws(',', {", ".join(
      "CASE WHEN NOT " + _SAME.format(a=f'c."{x}"', b=f's."{y}"') + f" THEN '{x}' END" for x, y in _COMPARED)}), '') AS d
  FROM ({DAILY_REPORT_SQL}) c JOIN report_store s ON c.ISIN = s.ISIN AND c."Date" = s."Date"
)
"""


# --- bar quality and profiles ---------------------------------------------------

def deduplicated_bars(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One copy of each bar delivered several times (earliest landing kept).

    The result is written as a table (in ``out_dir`` or a new folder under
    the shared checkpoint folder) and read back from there.
    """
    out = out_dir or new_run_dir(spark, "deduplicated-bars")
    bars = _bars(spark, tables_dir)
    bar_jobs.write_deduplicated(bars, out)
    return spark.read.schema(bars.schema).parquet(out)


_SOURCE_LIST = 'ISIN, Mnemonic, SecurityDesc, SecurityType, Currency, SecurityID, "Date", "Time", StartPrice, MaxPrice, MinPrice, EndPrice, TradedVolume, NumberOfTrades'
# One copy per group of equal bars, earliest landing kept.
DEDUPLICATED_BARS_SQL = f"""
SELECT {_SOURCE_LIST}, arg_min(source_path, (landed_at, source_path)) AS source_path, min(landed_at) AS landed_at
FROM bars GROUP BY {_SOURCE_LIST}
"""


def incomplete_bar_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write complete and incomplete bars apart; return the incomplete ones.

    Returns ISIN, Date, Time, source_path and the comma-joined names of the
    missing columns of every incomplete bar.
    """
    out = out_dir or new_run_dir(spark, "quarantine")
    bar_jobs.quarantine_split(_bars(spark, tables_dir), out)
    return bar_jobs.read_quarantine(spark, out).select("ISIN", "Date", "Time", "source_path", "missing_columns")


_DOUBLE_COLUMNS = {"StartPrice", "MaxPrice", "MinPrice", "EndPrice"}


def _missing(c: str) -> str:
    return f"({c} IS NULL OR {nan(c)})" if c.strip('"') in _DOUBLE_COLUMNS else f"{c} IS NULL"


# Incomplete bars with the names of their missing columns.
INCOMPLETE_BAR_QUARANTINE_SQL = f"""
SELECT ISIN, "Date", "Time", source_path,
       concat_ws(',', {", ".join(f"CASE WHEN {_missing(c)} THEN '{c.strip(chr(34))}' END" for c in _SOURCE_LIST.split(", "))}) AS missing_columns
FROM bars WHERE {" OR ".join(_missing(c) for c in _SOURCE_LIST.split(", "))}
"""


def duplicate_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar rows that occur more than once, identical in all columns."""
    return clean.duplicate_rows(_bars(spark, tables_dir))


# Rows occurring two or more times, equal in all columns.
DUPLICATE_BARS_SQL = f"""
SELECT {_SOURCE_LIST}, source_path, landed_at, count(*) AS copies
FROM bars GROUP BY {_SOURCE_LIST}, source_path, landed_at HAVING count(*) >= 2
"""


def cross_file_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of files sharing bar rows, with the number of shared rows."""
    return quality.cross_file_duplicates(_bars(spark, tables_dir))


# Pairs of files sharing rows, by brute-force self join of distinct rows.
CROSS_FILE_DUPLICATES_SQL = f"""
WITH d AS (SELECT DISTINCT {_SOURCE_LIST}, source_path FROM bars)
SELECT a.source_path AS file_a, b.source_path AS file_b, count(*) AS shared_rows
FROM d a JOIN d b ON a.source_path < b.source_path AND {" AND ".join(
    f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in _SOURCE_LIST.split(", "))}
GROUP BY 1, 2
"""


def volume_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instrument-days whose reported volume counts repeated deliveries of a bar."""
    return quality.volume_restatement(clean.drop_incomplete(_bars(spark, tables_dir)))


# Daily volume with and without copies of clean bars, where they differ.
VOLUME_RESTATEMENT_SQL = f"""
SELECT a.ISIN, a."Date", a.v AS reported_volume, b.v AS restated_volume, a.n - b.n AS extra_bars
FROM (SELECT ISIN, "Date", sum(TradedVolume)::BIGINT AS v, count(*) AS n
      FROM ({CLEAN_BARS_SQL}) GROUP BY 1, 2) a
JOIN (SELECT ISIN, "Date", sum(TradedVolume)::BIGINT AS v, count(*) AS n
      FROM (SELECT DISTINCT {_SOURCE_LIST} FROM ({CLEAN_BARS_SQL})) GROUP BY 1, 2) b
  ON a.ISIN = b.ISIN AND a."Date" = b."Date" WHERE a.v <> b.v
"""


def bar_price_sanity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars whose prices contradict each other or are not positive."""
    return quality.bar_price_sanity(_bars(spark, tables_dir))


def _ok(*cols: str) -> str:
    return " AND ".join(f"{c} IS NOT NULL AND NOT {nan(c)}" for c in cols)


_RULES = [
    ("min_above_max", _ok("MinPrice", "MaxPrice") + " AND MinPrice > MaxPrice"),
    ("start_outside", _ok("StartPrice", "MinPrice", "MaxPrice") + " AND (StartPrice < MinPrice OR StartPrice > MaxPrice)"),
    ("end_outside", _ok("EndPrice", "MinPrice", "MaxPrice") + " AND (EndPrice < MinPrice OR EndPrice > MaxPrice)"),
    ("non_positive", _ok("StartPrice", "MaxPrice", "MinPrice", "EndPrice")
     + " AND (StartPrice <= 0 OR MaxPrice <= 0 OR MinPrice <= 0 OR EndPrice <= 0)"),
]
# One row per bar and broken price rule.
BAR_PRICE_SANITY_SQL = " UNION ALL ".join(
    f"SELECT ISIN, \"Date\", \"Time\", source_path, '{name}' AS rule FROM bars WHERE {cond}" for name, cond in _RULES
)


def off_calendar_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars dated on days the market is closed."""
    return quality.off_calendar_bars(_bars(spark, tables_dir))


# Bars dated on weekends or closed weekdays.
OFF_CALENDAR_BARS_SQL = """
SELECT ISIN, "Date", "Time", source_path FROM bars
WHERE dayofweek("Date") IN (0, 6)
   OR "Date" IN (DATE '2024-12-24', DATE '2024-12-25', DATE '2024-12-26', DATE '2024-12-31')
"""


def misfiled_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars whose Date differs from their folder's date."""
    return quality.misfiled_bars(_bars(spark, tables_dir))


# Bars whose Date differs from their folder's date.
MISFILED_BARS_SQL = f"""
SELECT ISIN, "Date", "Time", source_path, {FOLDER_DATE_SQL} AS folder_date
FROM bars WHERE "Date" IS DISTINCT FROM {FOLDER_DATE_SQL}
"""


def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that landed after the ledger recorded their date as processed."""
    return quality.late_files(_bars(spark, tables_dir), _ledger(spark, tables_dir))



def late_dates_to_reprocess(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar dates with rows in late files."""
    return quality.late_dates_to_reprocess(_bars(spark, tables_dir), _ledger(spark, tables_dir))


# Bar dates with rows in late files.
LATE_DATES_TO_REPROCESS_SQL = f"""
SELECT b."Date", count(DISTINCT b.source_path) AS late_files, count(*) AS late_rows
FROM bars b JOIN ({LATE_FILES_SQL}) l ON b.source_path = l.source_path GROUP BY 1
"""


def instrument_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trading activity profile per instrument."""
    return profile.instrument_activity(_bars(spark, tables_dir))


# Activity profile per instrument.
INSTRUMENT_ACTIVITY_SQL = """
SELECT ISIN, min("Date") AS first_date, max("Date") AS last_date, count(DISTINCT "Date") AS trading_days,
       count(*) AS bar_rows, sum(TradedVolume)::BIGINT AS total_volume, count(DISTINCT source_path) AS files
FROM bars GROUP BY ISIN
"""


def instrument_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptive attributes per instrument as last delivered."""
    return profile.instrument_attributes(_bars(spark, tables_dir))


# Attributes of each instrument's latest delivered row.
INSTRUMENT_ATTRIBUTES_SQL = """
SELECT ISIN, Mnemonic, SecurityDesc, SecurityType, Currency, SecurityID, first_seen, last_seen FROM (
  SELECT *, row_number() OVER (
           PARTITION BY ISIN ORDER BY landed_at DESC, "Date" DESC, "Time" DESC NULLS LAST, source_path,
           Mnemonic DESC NULLS LAST, SecurityDesc DESC NULLS LAST, SecurityType DESC NULLS LAST,
           Currency DESC NULLS LAST, SecurityID DESC NULLS LAST) AS rn,
         min(landed_at) OVER (PARTITION BY ISIN) AS first_seen,
         max(landed_at) OVER (PARTITION BY ISIN) AS last_seen
  FROM bars
) WHERE rn = 1
"""


def stale_instruments(spark: SparkSession, tables_dir: str, cutoff=dt.date(2024, 12, 16)) -> DataFrame:
    """Instruments without a bar since ``cutoff``."""
    return profile.stale_instruments(_bars(spark, tables_dir), cutoff)


# Instruments without a bar since the cut-off.
STALE_INSTRUMENTS_SQL = """
SELECT ISIN, max("Date") AS last_date FROM bars GROUP BY ISIN HAVING max("Date") < DATE '2024-12-16'
"""


def instrument_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekdays inside each instrument's history without any bar."""
    return calendar.instrument_gaps(_bars(spark, tables_dir))


# Weekdays without a bar inside each instrument's history.
INSTRUMENT_GAPS_SQL = """
WITH p AS (SELECT DISTINCT ISIN, "Date" FROM bars),
b AS (SELECT ISIN, min("Date") AS lo, max("Date") AS hi FROM p GROUP BY 1),
s AS (SELECT b.ISIN, g.d::DATE AS d FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(d)
      WHERE dayofweek(g.d) NOT IN (0, 6))
SELECT s.ISIN, s.d AS missing_date FROM s ANTI JOIN p ON s.ISIN = p.ISIN AND s.d = p."Date"
"""


def instrument_resume_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instrument, the earliest gap and the look-back day before it."""
    return calendar.instrument_resume_dates(_bars(spark, tables_dir))


# Earliest gap per instrument and the day before it.
INSTRUMENT_RESUME_DATES_SQL = f"""
SELECT ISIN, min(missing_date) AS resume_date, min(missing_date) - 1 AS lookback_date
FROM ({INSTRUMENT_GAPS_SQL}) GROUP BY ISIN
"""


# --- ledger ---------------------------------------------------------------------

def processed_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct dates the ledger records as processed."""
    return calendar.processed_dates(_ledger(spark, tables_dir))


_LEDGER_DATES_SQL = "SELECT DISTINCT strptime(source_date, '%Y-%m-%d')::DATE AS source_date FROM ledger"
# Distinct processed dates of the ledger.
PROCESSED_DATES_SQL = _LEDGER_DATES_SQL


def missing_dates(spark: SparkSession, tables_dir: str, first=FIRST_DATE, end=END_DATE) -> DataFrame:
    """Calendar days in the range that the ledger does not record."""
    processed = calendar.processed_dates(_ledger(spark, tables_dir))
    return calendar.missing_dates(spark, processed, first, end)


# Days from 2024-09-02 through 2024-12-31 the ledger lacks.
MISSING_DATES_SQL = f"""
SELECT g.d::DATE AS source_date FROM generate_series(DATE '2024-09-02', DATE '2024-12-31', INTERVAL 1 DAY) g(d)
WHERE g.d::DATE NOT IN ({_LEDGER_DATES_SQL})
"""


def resume_date(spark: SparkSession, tables_dir: str, first=FIRST_DATE, end=END_DATE) -> DataFrame:
    """The earliest unprocessed day in the range and the look-back day."""
    processed = calendar.processed_dates(_ledger(spark, tables_dir))
    return calendar.resume_date(spark, processed, first, end)


# Earliest missing day and the look-back day.
RESUME_DATE_SQL = f"""
SELECT min(source_date) AS resume_date, min(source_date) - 1 AS lookback_date
FROM ({MISSING_DATES_SQL}) HAVING min(source_date) IS NOT NULL
"""


def pending_dates(spark: SparkSession, tables_dir: str, first=FIRST_DATE, end=END_DATE) -> DataFrame:
    """The resume date and every date folder the next run must read."""
    processed = calendar.processed_dates(_ledger(spark, tables_dir))
    return calendar.pending_dates(spark, processed, first, end)


# Days from the look-back day through the end date, with the resume date.
PENDING_DATES_SQL = f"""
SELECT g.d::DATE AS source_date, r.resume_date
FROM ({RESUME_DATE_SQL}) r, generate_series(r.lookback_date, DATE '2024-12-31', INTERVAL 1 DAY) g(d)
"""


def shift_dates(spark: SparkSession, tables_dir: str, fmt: str = "yyyy-MM-dd", days: int = 1,
                default=END_DATE) -> DataFrame:
    """Ledger dates moved back by ``days`` and formatted again."""
    return calendar.shift_dates(_ledger(spark, tables_dir), "source_date", fmt, days, default)


# Ledger dates one day back, as text.
SHIFT_DATES_SQL = """
SELECT source_date,
       strftime(coalesce(strptime(source_date, '%Y-%m-%d')::DATE, DATE '2024-12-31') - 1, '%Y-%m-%d') AS shifted_date
FROM ledger
"""


def ledger_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per processed date with entry count and first/last processing time."""
    return calendar.ledger_compact(_ledger(spark, tables_dir))


# One row per processed date with count and first/last processing time.
LEDGER_COMPACT_SQL = f"""
SELECT strptime(source_date, '%Y-%m-%d')::DATE AS source_date, count(*) AS entries,
       min({PROCESSING_TIME_SQL}) AS first_processed_at, max({PROCESSING_TIME_SQL}) AS last_processed_at
FROM ledger GROUP BY 1
"""


# --- stored report --------------------------------------------------------------

def filter_from_date(spark: SparkSession, tables_dir: str, from_date=dt.date(2024, 8, 26)) -> DataFrame:
    """Stored report rows on or after ``from_date``."""
    return report.filter_from_date(_store(spark, tables_dir), from_date)


# Stored rows from 2024-08-26 on.
FILTER_FROM_DATE_SQL = """SELECT * FROM report_store WHERE "Date" >= DATE '2024-08-26'"""


def project_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored report with its columns under the configured target names."""
    return report.project_report(_store(spark, tables_dir))


# Stored rows under the target names.
PROJECT_REPORT_SQL = """
SELECT ISIN AS isin, "Date" AS trade_date, opening_price_eur AS open_eur, closing_price_eur AS close_eur,
       minimum_price_eur AS low_eur, maximum_price_eur AS high_eur, daily_traded_volume AS volume,
       change_prev_closing_pct AS change_pct
FROM report_store
"""


def sort_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored report ordered by instrument and date."""
    return report.sort_report(_store(spark, tables_dir))


# Stored rows ordered by instrument and date.
SORT_REPORT_SQL = """SELECT * FROM report_store ORDER BY ISIN, "Date\""""


def report_export(
    spark: SparkSession,
    tables_dir: str,
    first=dt.date(2024, 9, 2),
    end=dt.date(2024, 9, 6),
    fmt: str = "csv",
    out_dir: str | None = None,
) -> DataFrame:
    """Export the stored report of a date range under a key stamped with the end date.

    Writes the rows as CSV (or Parquet) at ``<out>/report_<yyyymmdd>.<fmt>`` and
    returns what was written, read back with the report schema.
    """
    from barledger.schema import STORED_REPORT_SCHEMA
    from barledger.sources.sinks import keyed_sink

    rows = report.filter_from_date(_store(spark, tables_dir), first).where(F.col("Date") <= F.lit(end))
    base = (out_dir or new_run_dir(spark, "export")) + "/report_"
    path = keyed_sink(rows, base, end, "%Y%m%d", fmt)
    if fmt == "csv":
        return spark.read.schema(STORED_REPORT_SCHEMA).option("header", True).option("escape", '"').csv(path)
    return spark.read.schema(STORED_REPORT_SCHEMA).parquet(path)


# Stored rows from 2024-09-02 through 2024-09-06.
REPORT_EXPORT_SQL = """SELECT * FROM report_store WHERE "Date" BETWEEN DATE '2024-09-02' AND DATE '2024-09-06'"""


__all__ = [name for name, obj in list(globals().items()) if callable(obj) and not name.startswith("_")
           and getattr(obj, "__module__", None) == __name__]


def deepest_drawdowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instrument, its deepest fall from a high close to a later low one, and the recovery."""
    return moves.deepest_drawdowns(daily_ohlc(spark, tables_dir))


# All pairs of closes of an instrument, the deepest fall first.
DEEPEST_DRAWDOWNS_SQL = f"""
WITH c AS (SELECT ISIN, "Date" AS d, closing_price AS p FROM ({DAILY_SQL}) WHERE closing_price > 0),
f AS (
  SELECT a.ISIN, a.d AS peak_date, a.p AS peak_close, b.d AS trough_date, b.p AS trough_close, (a.p - b.p) / a.p * 100 AS drawdown_pct
  FROM c a JOIN c b ON a.ISIN = b.ISIN AND a.d < b.d WHERE a.p > b.p
  QUALIFY row_number() OVER (PARTITION BY a.ISIN ORDER BY drawdown_pct DESC, b.d, a.d DESC) = 1
)
SELECT f.*, (SELECT min(c.d) FROM c WHERE c.ISIN = f.ISIN AND c.d > f.trough_date AND c.p >= f.peak_close) AS recovery_date FROM f
"""


def intraday_volume_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each instrument's traded volume usually spreads over the hours of the day."""
    return profile.intraday_volume_curve(clean.drop_incomplete(_bars(spark, tables_dir)))


# Every hour that an instrument trades in, with its share on each of the instrument's days.
INTRADAY_VOLUME_CURVE_SQL = f"""
WITH b AS (SELECT ISIN, "Date" AS d, split_part("Time", ':', 1)::INT AS hour, TradedVolume AS v FROM ({CLEAN_BARS_SQL})),
days AS (SELECT ISIN, d, sum(v) AS total FROM b GROUP BY ALL HAVING sum(v) <> 0),
hours AS (SELECT DISTINCT ISIN, hour FROM b JOIN days USING (ISIN, d)),
traded AS (SELECT ISIN, d, hour, sum(v) AS v FROM b GROUP BY ALL)
SELECT ISIN, hour, count(*) AS days, avg(coalesce(t.v, 0) / total) AS mean_share
FROM hours JOIN days USING (ISIN) LEFT JOIN traded t USING (ISIN, d, hour) GROUP BY ALL
"""


def instrument_catch_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored report after each instrument was caught up from its own first missing date."""
    return catch_up_instruments(daily.daily_aggregate(clean.drop_incomplete(_bars(spark, tables_dir))), _store(spark, tables_dir))


INSTRUMENT_CATCH_UP_SQL = f"""
WITH d AS ({DAILY_SQL}),
r AS (SELECT ISIN, min("Date") AS r FROM d ANTI JOIN report_store s USING (ISIN, "Date") GROUP BY 1),
kept AS (SELECT s.* FROM report_store s LEFT JOIN r USING (ISIN) WHERE r IS NULL OR "Date" < r),
rows_of AS (
  SELECT d.*, false AS old FROM d JOIN r USING (ISIN) WHERE "Date" >= r
  UNION ALL BY NAME SELECT ISIN, "Date", closing_price_eur AS closing_price, true AS old FROM kept
),
lagged AS (SELECT *, lag(closing_price) OVER (PARTITION BY ISIN ORDER BY "Date") AS p FROM rows_of)
SELECT * FROM kept
UNION ALL
SELECT ISIN, "Date", {round2("opening_price")}, {round2("closing_price")}, {round2("minimum_price")}, {round2("maximum_price")},
       daily_traded_volume, {round2("(closing_price - p) / nullif(p, 0) * 100")}
FROM lagged WHERE NOT old
"""


def file_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered file with its numbers of incomplete, misfiled, badly priced and repeated rows."""
    return quality.file_quality_report(_bars(spark, tables_dir))


# Every row judged on its own; copies are numbered within and ordered across files.
FILE_QUALITY_REPORT_SQL = f"""
WITH b AS (SELECT *, min(landed_at) OVER (PARTITION BY source_path) AS landed FROM bars),
r AS (
  SELECT *, row_number() OVER (PARTITION BY {_SOURCE_LIST}, source_path) AS copy,
         min((landed, source_path)) OVER (PARTITION BY {_SOURCE_LIST}) AS first_file
  FROM b
)
SELECT source_path, landed AS landed_at, count(*) AS bar_rows,
       count(*) FILTER ({" OR ".join(missing(f'"{f.name}"', f.name in PRICE_COLUMNS) for f in SOURCE_SCHEMA.fields)}) AS incomplete_rows,
       count(*) FILTER ("Date" IS DISTINCT FROM {FOLDER_DATE_SQL}) AS misfiled_rows,
       count(*) FILTER ({" OR ".join(f"({cond})" for _, cond in _RULES)}) AS bad_price_rows,
       count(*) FILTER (copy > 1) AS repeated_rows,
       count(*) FILTER ((landed, source_path) > first_file) AS known_rows
FROM r GROUP BY source_path, landed
"""


def clustered_previous_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each instrument-day's close and the previous one, read from a daily table bucketed by instrument.

    The table is created from the days before December; those of December then
    arrive as an update, with the last November days delivered again.
    """
    days = daily.daily_aggregate(clean.drop_incomplete(_bars(spark, tables_dir)))
    path = new_run_dir(spark, "clustered-daily")
    table = os.path.basename(path).replace("-", "_")
    clustered.create_clustered_store(days.where("Date < '2024-12-01'"), table, path)
    clustered.replace_clustered_days(days.where("Date >= '2024-11-25'"), table)
    stored = clustered.read_clustered_store(spark, table).select("ISIN", "Date", "closing_price")
    return daily.with_previous_close(stored)


# The table gives the same closes as the bars.
CLUSTERED_PREVIOUS_CLOSE_SQL = PREVIOUS_CLOSE_SQL
