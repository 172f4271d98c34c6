"""The raw-quote monitors as jobs: stream the landed raw files once and report.

Each call uses a new state folder below the shared checkpoint folder; a
long-running deployment passes a fixed ``state_root`` instead and reruns
resume from its checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.session import fresh_dir
from quotewise.streaming import raw_monitors
from quotewise.sources.tables import RAW_QUOTES


def _run(spark: SparkSession, base_dir: str, name: str, state_root: str | None) -> DataFrame:
    root = state_root or fresh_dir(spark, "streams")
    return raw_monitors.monitor(spark, name, base_dir, root)


def stream_raw_dedupe(spark: SparkSession, base_dir: str, state_root: str | None = None) -> DataFrame:
    out = _run(spark, base_dir, "raw_dedupe", state_root)
    return out.select(*[F.col(f.name).cast(f.dataType) for f in RAW_QUOTES.fields])


def stream_latest_bar(spark: SparkSession, base_dir: str, state_root: str | None = None) -> DataFrame:
    out = _run(spark, base_dir, "latest_bar", state_root)
    return out.select(*[F.col(f.name).cast(f.dataType) for f in RAW_QUOTES.fields])


def stream_ticker_coverage(spark: SparkSession, base_dir: str, state_root: str | None = None) -> DataFrame:
    out = _run(spark, base_dir, "ticker_coverage", state_root)
    return out.select("snapshot_date", "ticker", F.col("rows").cast("long"), "first_date", "last_date")


def stream_quality_counts(spark: SparkSession, base_dir: str, state_root: str | None = None) -> DataFrame:
    out = _run(spark, base_dir, "quality_counts", state_root)
    return out.select("snapshot_date", *[F.col(c).cast("long") for c in ("rows", "empty_bars", "missing_adj_close", "zero_volume", "weekend_rows", "duplicate_rows")])
