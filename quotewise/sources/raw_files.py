"""Raw price downloads kept as dated CSV files, of which the newest counts."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.sources.csv_files import file_names

NAME = re.compile(r"prices_raw_(\d{8})\.csv")
SCHEMA = "Date date, Ticker string, Open double, High double, Low double, Close double, `Adj Close` double, Volume double"
FIELDS = {"Date": "quote_date", "Ticker": "ticker", "Open": "open_price", "High": "high_price", "Low": "low_price", "Close": "close_price", "Adj Close": "adj_close", "Volume": "volume"}


def newest_download(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the download with the greatest date in its name, as raw quotes.

    A download is a file or a folder of parts in name order. ``ingest_seq``
    tells a row's place in it; file times and other names don't matter.
    """
    dated = {m[1]: m[0] for m in map(NAME.fullmatch, file_names(spark, folder)) if m}
    if not dated:
        raise FileNotFoundError(f"{folder} holds no download named prices_raw_<yyyymmdd>.csv")
    rows = (
        spark.read.schema(SCHEMA)
        .options(header=True, enforceSchema=False, mode="FAILFAST", dateFormat="yyyy-MM-dd", nullValue="")
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(f"{folder}/{dated[max(dated)]}")
    )
    place = F.struct("_metadata.file_name", "_metadata.file_block_start", F.monotonically_increasing_id().alias("row"))
    return rows.select(*(F.col(f"`{c}`").alias(new) for c, new in FIELDS.items()), place.alias("ingest_seq"))
