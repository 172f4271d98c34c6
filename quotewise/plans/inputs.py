"""Loading the landed tables and building the clean panel for a job.

Every job takes the folder that holds the landed tables (``base_dir``) and
reads them under their declared schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.operators import cleaning
from quotewise.sources.tables import read_table


def raw_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_quotes")


def watchlist(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "watchlist")


def watchlist_entries(spark: SparkSession, base_dir: str) -> list[tuple[str, int]]:
    """(ticker, list_position) in list order; they name the columns of wide tables."""
    rows = watchlist(spark, base_dir).select("ticker", "list_position").orderBy("list_position").collect()
    return [(r["ticker"], int(r["list_position"])) for r in rows]


def restrict(snapshot: DataFrame, spark: SparkSession, base_dir: str, universe) -> DataFrame:
    """Apply a universe: 'all', 'watchlist', or an explicit list of tickers."""
    if universe == "all":
        return snapshot
    if universe == "watchlist":
        return cleaning.in_watchlist(snapshot, watchlist(spark, base_dir))
    return snapshot.filter(F.col("ticker").isin(list(universe)))


def clean_prices(spark: SparkSession, base_dir: str, universe="all", strict: bool = False, raw: DataFrame | None = None) -> DataFrame:
    """The clean daily panel of the newest raw snapshot for a universe."""
    raw = raw if raw is not None else raw_quotes(spark, base_dir)
    snap = restrict(cleaning.newest_snapshot(raw), spark, base_dir, universe)
    return cleaning.clean_panel(snap, strict=strict)
