"""Declared schemas of the landed tables and readers that apply them.

Every read names its schema, so a file whose columns drift fails at the scan
instead of deep inside a job, and Parquet only decodes the columns a plan uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PRICE_FIELDS = ("open_price", "high_price", "low_price", "close_price", "adj_close")
PANEL_PRICES = ("open", "high", "low", "close", "adj_close")

RAW_QUOTES = T.StructType(
    [
        T.StructField("quote_date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("open_price", T.DoubleType()),
        T.StructField("high_price", T.DoubleType()),
        T.StructField("low_price", T.DoubleType()),
        T.StructField("close_price", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

SECURITIES = T.StructType(
    [
        T.StructField("security_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("delisted_on", T.DateType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

WATCHLIST = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("list_position", T.LongType()),
    ]
)

MARKET_HOLIDAYS = T.StructType(
    [
        T.StructField("holiday_date", T.DateType()),
        T.StructField("market", T.StringType()),
        T.StructField("holiday_name", T.StringType()),
    ]
)

STORED_FORECASTS = T.StructType(
    [
        T.StructField("forecast_id", T.LongType()),
        T.StructField("date_key", T.IntegerType()),
        T.StructField("ticker_key", T.IntegerType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("forecast_value", T.DecimalType(12, 4)),
        T.StructField("lower_bound", T.DecimalType(12, 4)),
        T.StructField("upper_bound", T.DecimalType(12, 4)),
        T.StructField("run_date", T.DateType()),
    ]
)

FORECAST_ARCHIVE = T.StructType(
    [
        T.StructField("archive_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("forecast_date", T.DateType()),
        T.StructField("forecast_value", T.DecimalType(12, 4)),
        T.StructField("lower_bound", T.DecimalType(12, 4)),
        T.StructField("upper_bound", T.DecimalType(12, 4)),
    ]
)

# One bar of the wide vendor download: the field names as the vendor sends them.
BAR = T.StructType(
    [
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Adj Close", T.DoubleType()),
        T.StructField("Volume", T.DoubleType()),
    ]
)

# The clean daily panel: one row per (date, ticker).
PANEL = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("daily_return", T.DoubleType()),
    ]
)

SCHEMAS = {
    "raw_quotes": RAW_QUOTES,
    "securities": SECURITIES,
    "watchlist": WATCHLIST,
    "market_holidays": MARKET_HOLIDAYS,
    "stored_forecasts": STORED_FORECASTS,
    "forecast_archive": FORECAST_ARCHIVE,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def wide_quotes_schema(tickers: list[str]) -> T.StructType:
    """Schema of the wide download: a Date column and one bar struct per ticker."""
    fields = [T.StructField("Date", T.DateType())]
    fields += [T.StructField(t, BAR) for t in tickers]
    return T.StructType(fields)


def read_wide_quotes(spark: SparkSession, base_dir: str, tickers: list[str]) -> DataFrame:
    """Read the wide download, declaring only the ticker columns a job needs.

    Columns that are not asked for are never decoded; a requested ticker
    missing from the file reads as NULL bars and so yields no rows.
    """
    return spark.read.schema(wide_quotes_schema(tickers)).parquet(
        table_path(base_dir, "wide_quotes")
    )
