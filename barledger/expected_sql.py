"""Building blocks of DuckDB SQL that states what the jobs return; tests compare with it.

DuckDB drops NaN tests it pushes into its Parquet scan, so NaN checks here
go through a text cast that keeps them out of the scan.
"""

SOURCE_COLUMN_LIST = (
    'ISIN, Mnemonic, SecurityDesc, SecurityType, Currency, SecurityID, "Date", "Time", '
    "StartPrice, MaxPrice, MinPrice, EndPrice, TradedVolume, NumberOfTrades"
)


def nan(col: str) -> str:
    """SQL test for NaN that DuckDB evaluates after the scan."""
    return f"isnan({col}::VARCHAR::DOUBLE)"


def missing(col: str, is_double: bool) -> str:
    return f"({col} IS NULL OR {nan(col)})" if is_double else f"{col} IS NULL"


_DOUBLES = {"StartPrice", "MaxPrice", "MinPrice", "EndPrice"}
_SOURCE = [c.strip().strip('"') for c in SOURCE_COLUMN_LIST.split(",")]

# Bars with no null and no NaN in any source column.
CLEAN_BARS_SQL = "SELECT * FROM bars WHERE NOT (" + " OR ".join(
    missing(f'"{c}"', c in _DOUBLES) for c in _SOURCE
) + ")"

# Unrounded daily aggregates of clean bars (first/last bar by Time, StartPrice).
DAILY_SQL = f"""
SELECT ISIN, "Date",
       arg_min(StartPrice, ("Time", StartPrice)) AS opening_price,
       arg_max(StartPrice, ("Time", StartPrice)) AS closing_price,
       min(MinPrice) AS minimum_price, max(MaxPrice) AS maximum_price,
       sum(TradedVolume)::BIGINT AS daily_traded_volume
FROM ({CLEAN_BARS_SQL}) GROUP BY ISIN, "Date"
"""


def round2(expr: str) -> str:
    """Round half to even on the binary value times 100, as the report does."""
    return f"(round_even(({expr}) * 100, 0) / 100 + 0.0)"


# The daily report over bars, with the change column as computed.
DAILY_REPORT_SQL = f"""
WITH lagged AS (
  SELECT *, lag(closing_price) OVER (PARTITION BY ISIN ORDER BY "Date") AS p FROM ({DAILY_SQL})
)
SELECT ISIN, "Date",
       {round2("opening_price")} AS opening_price_eur,
       {round2("closing_price")} AS closing_price_eur,
       {round2("minimum_price")} AS minimum_price_eur,
       {round2("maximum_price")} AS maximum_price_eur,
       daily_traded_volume,
       {round2("(closing_price - p) / nullif(p, 0) * 100")} AS "change_prev_closing_%"
FROM lagged
"""

# Folder date of a relative source path.
FOLDER_DATE_SQL = "try_cast(nullif(regexp_extract(source_path, '^[^/]*(\\d{4}-\\d{2}-\\d{2})/', 1), '') AS DATE)"

# Ledger processing stamp as a timestamp (date-only values mean midnight).
PROCESSING_TIME_SQL = (
    "strptime(CASE WHEN length(datetime_of_processing) = 10 "
    "THEN datetime_of_processing || ' 00:00:00' ELSE datetime_of_processing END, '%Y-%m-%d %H:%M:%S')"
)

# First processing time per ledger date.
FIRST_PROCESSED_SQL = f"""
SELECT strptime(source_date, '%Y-%m-%d')::DATE AS folder_date, min({PROCESSING_TIME_SQL}) AS first_processed_at
FROM ledger GROUP BY 1
"""

# Files that landed after their folder date was first processed.
LATE_FILES_SQL = f"""
WITH files AS (
  SELECT source_path, max(landed_at) AS landed_at, count(*) AS "rows", {FOLDER_DATE_SQL} AS folder_date
  FROM bars GROUP BY source_path
)
SELECT f.source_path, f.folder_date, f.landed_at, l.first_processed_at, f."rows"
FROM files f JOIN ({FIRST_PROCESSED_SQL}) l USING (folder_date)
WHERE f.landed_at > l.first_processed_at
"""
