"""Column names and Spark schemas of bars, the ledger and the daily report."""

from pyspark.sql import types as T

# The fourteen columns a delivered bar file carries, in file order.
SOURCE_COLUMNS = [
    "ISIN",
    "Mnemonic",
    "SecurityDesc",
    "SecurityType",
    "Currency",
    "SecurityID",
    "Date",
    "Time",
    "StartPrice",
    "MaxPrice",
    "MinPrice",
    "EndPrice",
    "TradedVolume",
    "NumberOfTrades",
]

SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("ISIN", T.StringType()),
        T.StructField("Mnemonic", T.StringType()),
        T.StructField("SecurityDesc", T.StringType()),
        T.StructField("SecurityType", T.StringType()),
        T.StructField("Currency", T.StringType()),
        T.StructField("SecurityID", T.LongType()),
        T.StructField("Date", T.DateType()),
        T.StructField("Time", T.StringType()),
        T.StructField("StartPrice", T.DoubleType()),
        T.StructField("MaxPrice", T.DoubleType()),
        T.StructField("MinPrice", T.DoubleType()),
        T.StructField("EndPrice", T.DoubleType()),
        T.StructField("TradedVolume", T.LongType()),
        T.StructField("NumberOfTrades", T.LongType()),
    ]
)

PRICE_COLUMNS = ["StartPrice", "MaxPrice", "MinPrice", "EndPrice"]

# A bar as stored in a table: the source columns plus the file it came from
# (relative to the source root) and when that file landed.
BAR_SCHEMA = T.StructType(
    SOURCE_SCHEMA.fields
    + [
        T.StructField("source_path", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

# Daily report as computed. The change column keeps the historical name with a
# percent sign; the stored report uses CHANGE_STORED instead.
CHANGE = "change_prev_closing_%"
CHANGE_STORED = "change_prev_closing_pct"

REPORT_COLUMNS = [
    "ISIN",
    "Date",
    "opening_price_eur",
    "closing_price_eur",
    "minimum_price_eur",
    "maximum_price_eur",
    "daily_traded_volume",
    CHANGE,
]

STORED_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("ISIN", T.StringType()),
        T.StructField("Date", T.DateType()),
        T.StructField("opening_price_eur", T.DoubleType()),
        T.StructField("closing_price_eur", T.DoubleType()),
        T.StructField("minimum_price_eur", T.DoubleType()),
        T.StructField("maximum_price_eur", T.DoubleType()),
        T.StructField("daily_traded_volume", T.LongType()),
        T.StructField(CHANGE_STORED, T.DoubleType()),
    ]
)
STORED_REPORT_COLUMNS = [f.name for f in STORED_REPORT_SCHEMA.fields]

# Unrounded daily aggregates kept between incremental runs, so that the next
# run can compute its first change against an exact previous close.
DAILY_STORE_SCHEMA = T.StructType(
    [
        T.StructField("ISIN", T.StringType()),
        T.StructField("Date", T.DateType()),
        T.StructField("opening_price", T.DoubleType()),
        T.StructField("closing_price", T.DoubleType()),
        T.StructField("minimum_price", T.DoubleType()),
        T.StructField("maximum_price", T.DoubleType()),
        T.StructField("daily_traded_volume", T.LongType()),
    ]
)

# Ledger ("meta file") of processed dates, as text the way it is stored.
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("source_date", T.StringType()),
        T.StructField("datetime_of_processing", T.StringType()),
    ]
)

# Text values that CSV readers conventionally treat as missing: the empty
# field plus the default missing-value markers of common dataframe libraries.
NULL_TOKENS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]
