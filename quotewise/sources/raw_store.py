"""The raw quote store: landed vendor snapshots, one per extract run date.

Each landing is committed under its snapshot date; landing the same date
again commits a newer copy that replaces it for readers, and other
snapshots are untouched. Readers combine the landed snapshots with an
existing raw quote table, where a landed snapshot date supersedes the
table's rows of that date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.functions.columns import nan_to_null
from quotewise.sources.tables import PRICE_FIELDS, RAW_QUOTES
from quotewise.sources.versioned import VersionedTables

BAR_FIELDS = ("Open", "High", "Low", "Close", "Adj Close")
# A date's load sequence has room for every watchlist position, which is an INT.
POSITIONS_PER_DAY = 1 << 32


def long_quotes_from_wide(
    wide: DataFrame, tickers: list[tuple[str, int]], run_date: dt.date, start: str | dt.date = "2018-01-01"
) -> DataFrame:
    """Reshape the wide download (a bar struct per ticker) into long raw quote rows.

    ``tickers`` are (ticker, watchlist position) pairs whose column exists.
    NaN becomes NULL, bars with all five prices missing are left out, and
    the load sequence follows the date, then the watchlist order.
    """
    cells = F.array(
        *[
            F.struct(
                F.lit(t).alias("ticker"),
                F.lit(pos).cast("long").alias("_pos"),
                *[nan_to_null(F.col(f"`{t}`").getField(src)).alias(dst) for src, dst in zip(BAR_FIELDS, PRICE_FIELDS)],
                nan_to_null(F.col(f"`{t}`").getField("Volume")).alias("volume"),
            )
            for t, pos in tickers
        ]
    )
    dated = wide.filter(F.col("Date") >= F.lit(start).cast("date"))
    rows = dated.select(F.col("Date").alias("quote_date"), F.inline(cells))
    rows = rows.na.drop(how="all", subset=list(PRICE_FIELDS))
    run = F.lit(run_date).cast("date")
    return rows.select(
        "quote_date",
        "ticker",
        *PRICE_FIELDS,
        "volume",
        (F.unix_date("quote_date").cast("long") * POSITIONS_PER_DAY + F.col("_pos")).alias("ingest_seq"),
        run.alias("snapshot_date"),
        F.date_format(run, "yyyyMMdd").cast("long").alias("batch_id"),
    )


class RawStore:
    """Landed raw snapshots below ``root``, keyed by snapshot date."""

    def __init__(self, root: str):
        self.versions = VersionedTables(root)

    def land(self, spark: SparkSession, quotes: DataFrame, run_date: dt.date) -> str:
        """Commit ``quotes`` as the snapshot of ``run_date``; returns its folder."""
        return self.versions.publish(spark, {"quotes": quotes}, key=run_date.isoformat())

    def landed(self, spark: SparkSession) -> tuple[DataFrame | None, list[str]]:
        heads = self.versions.heads(spark)
        if not heads:
            return None, []
        paths = [f"{folder}/quotes" for _, folder in heads.values()]
        return spark.read.schema(RAW_QUOTES).parquet(*paths), sorted(heads)

    def read(self, spark: SparkSession, existing: DataFrame | None = None) -> DataFrame:
        """Existing raw quotes plus landed snapshots; a landing wins for its date."""
        landed, dates = self.landed(spark)
        if landed is None:
            if existing is None:
                raise ValueError("the raw store is empty")
            return existing
        if existing is None:
            return landed
        kept = existing.filter(~F.col("snapshot_date").isin([dt.date.fromisoformat(d) for d in dates]))
        return kept.unionByName(landed)
