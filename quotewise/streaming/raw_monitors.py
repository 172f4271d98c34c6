"""Structured Streaming monitors over arriving raw quotes.

Each monitor is a streaming aggregation in update mode. ``foreachBatch``
appends the keys a micro-batch changed to an upsert log, tagged with the
batch id; readers take the newest row per key (merge on read), so the sink
is append-only and idempotent: a micro-batch replayed after a failure
writes the same rows under the same id. The checkpoint folder records
source offsets and aggregation state, so a stopped monitor resumes without
losing or repeating a row. State is one row per key; on large inputs use
the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.functions.columns import is_missing, is_weekday
from quotewise.sources.tables import PRICE_FIELDS, RAW_QUOTES

RAW_COLUMNS = [f.name for f in RAW_QUOTES.fields]


def read_raw_stream(spark: SparkSession, folder: str, pattern: str = "raw_quotes*.parquet", max_files: int | None = None) -> DataFrame:
    """Raw quote files arriving in ``folder``, under the declared schema.

    ``pattern`` is a path glob: it matches single landed files as well as
    folders of part files, and files that arrive later are picked up by
    later micro-batches.
    """
    reader = spark.readStream.schema(RAW_QUOTES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def non_empty(quotes: DataFrame) -> DataFrame:
    """Bars with at least one price; NaN counts as missing."""
    empty = F.lit(True)
    for c in PRICE_FIELDS:
        empty = empty & is_missing(c)
    return quotes.filter(~empty)


class UpsertLog:
    """Append-only log of keyed rows; the newest batch's row wins per key."""

    def __init__(self, root: str, keys: list[str]):
        self.root = root.rstrip("/")
        self.keys = keys

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        path = f"{self.root}/micro_batch={batch_id}/part-{uuid.uuid4().hex[:12]}"
        batch.write.mode("errorifexists").parquet(path)

    def read(self, spark: SparkSession) -> DataFrame | None:
        try:
            log = spark.read.parquet(self.root)
        except AnalysisException:
            return None
        values = [c for c in log.columns if c not in self.keys and c != "micro_batch"]
        newest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "micro_batch").alias("_row"))
        return newest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def run_monitor(aggregated: DataFrame, sink: UpsertLog, checkpoint: str, available_now: bool = True):
    """Start the monitor; with ``available_now`` process what has arrived and stop."""
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(sink.write_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _picked(pick, keys: list[str], order: Column) -> list[Column]:
    """Every column of the row that ``pick`` takes by ``order``: one plain aggregate per column."""
    return [pick(c, order).alias(c) for c in RAW_COLUMNS if c not in keys]


def first_landed_aggregate(stream: DataFrame) -> DataFrame:
    """Per (snapshot, date, ticker) the non-empty row with the smallest ingest_seq."""
    rows = non_empty(stream)
    keys = ["snapshot_date", "quote_date", "ticker"]
    return rows.groupBy(*keys).agg(*_picked(F.min_by, keys, F.col("ingest_seq"))).select(*RAW_COLUMNS)


def latest_bar_aggregate(stream: DataFrame) -> DataFrame:
    """Per (snapshot, ticker) the non-empty row with the newest date, ties to the smallest ingest_seq."""
    rows = non_empty(stream)
    keys = ["snapshot_date", "ticker"]
    order = F.struct(F.col("quote_date"), -F.col("ingest_seq"))
    return rows.groupBy(*keys).agg(*_picked(F.max_by, keys, order)).select(*RAW_COLUMNS)


def coverage_aggregate(stream: DataFrame) -> DataFrame:
    rows = non_empty(stream)
    return rows.groupBy("snapshot_date", "ticker").agg(
        F.count(F.lit(1)).alias("rows"), F.min("quote_date").alias("first_date"), F.max("quote_date").alias("last_date")
    )


def quality_partials(stream: DataFrame) -> DataFrame:
    """Per (snapshot, date, ticker) counters; summed per snapshot when read."""
    empty = F.lit(True)
    for c in PRICE_FIELDS:
        empty = empty & is_missing(c)
    return stream.groupBy("snapshot_date", "quote_date", "ticker").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(empty).alias("empty_bars"),
        F.count_if(is_missing("adj_close")).alias("missing_adj_close"),
        F.count_if(F.col("volume") == 0).alias("zero_volume"),
        F.count_if(~is_weekday("quote_date")).alias("weekend_rows"),
    )


def quality_counts(partials: DataFrame) -> DataFrame:
    return partials.groupBy("snapshot_date").agg(
        F.sum("rows").alias("rows"),
        F.sum("empty_bars").alias("empty_bars"),
        F.sum("missing_adj_close").alias("missing_adj_close"),
        F.sum("zero_volume").alias("zero_volume"),
        F.sum("weekend_rows").alias("weekend_rows"),
        F.sum(F.col("rows") - 1).alias("duplicate_rows"),
    )


MONITORS = {
    "raw_dedupe": (first_landed_aggregate, ["snapshot_date", "quote_date", "ticker"]),
    "latest_bar": (latest_bar_aggregate, ["snapshot_date", "ticker"]),
    "ticker_coverage": (coverage_aggregate, ["snapshot_date", "ticker"]),
    "quality_counts": (quality_partials, ["snapshot_date", "quote_date", "ticker"]),
}


def monitor(spark: SparkSession, name: str, source: str, state_root: str, available_now: bool = True) -> DataFrame:
    """Run one monitor over the raw files in ``source``; returns its current result."""
    build, keys = MONITORS[name]
    sink = UpsertLog(f"{state_root}/{name}/sink", keys)
    run_monitor(build(read_raw_stream(spark, source)), sink, f"{state_root}/{name}/checkpoint", available_now)
    current = sink.read(spark)
    if current is None:
        raise ValueError("the monitor has seen no rows yet")
    if name == "quality_counts":
        return quality_counts(current)
    return current
