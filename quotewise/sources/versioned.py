"""Atomic, append-only publication of tables with plain Parquet.

A publication writes every table of a set into a fresh folder and then
appends one row to a commit log. Readers resolve the newest committed folder
(per key, when a store holds several independent parts such as raw
snapshots), so they see all tables of a publication or none, and a job that
stops half way leaves the previous version in force. A rerun "replaces" by
committing a newer folder: folders are never reused and nothing is deleted,
so a run only ever writes new paths. Old versions stay readable for audit
and rollback; pruning them is an operations decision outside these jobs.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("folder", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


class VersionedTables:
    """A folder holding versions of a table set and their commit log."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.log = f"{self.root}/_commits"

    def commits(self, spark: SparkSession) -> DataFrame | None:
        try:
            log = spark.read.schema(COMMIT_SCHEMA).parquet(self.log)
        except AnalysisException:
            return None
        return log

    def heads(self, spark: SparkSession) -> dict[str, tuple[int, str]]:
        """Newest (seq, folder) per key. The log has one row per publication."""
        log = self.commits(spark)
        if log is None:
            return {}
        newest = log.groupBy("key").agg(F.max_by(F.struct("seq", "folder"), F.struct("seq", "committed_at")).alias("h"))
        return {r["key"]: (r["h"]["seq"], r["h"]["folder"]) for r in newest.collect()}

    def latest(self, spark: SparkSession, key: str = "") -> tuple[int, str] | None:
        return self.heads(spark).get(key)

    def newest(self, spark: SparkSession) -> tuple[int, str, str] | None:
        """(seq, key, folder) of the most recent commit under any key."""
        heads = self.heads(spark)
        if not heads:
            return None
        key, (seq, folder) = max(heads.items(), key=lambda kv: kv[1][0])
        return seq, key, folder

    def read(self, spark: SparkSession, name: str, key: str = "") -> DataFrame | None:
        head = self.latest(spark, key)
        if head is None:
            return None
        return spark.read.parquet(f"{head[1]}/{name}")

    def stage(self, spark: SparkSession, tables: dict[str, DataFrame], key: str = "", fmt: str = "parquet", options: dict | None = None) -> tuple[int, str, str]:
        """Write the tables into a new, uncommitted folder."""
        log = self.commits(spark)
        top = None if log is None else log.agg(F.max("seq")).first()[0]
        seq = 1 if top is None else top + 1
        tag = f"{key}/" if key else ""
        folder = f"{self.root}/{tag}v{seq:08d}-{uuid.uuid4().hex[:12]}"
        for name, df in tables.items():
            writer = df.write.mode("errorifexists").format(fmt)
            for k, v in (options or {}).items():
                writer = writer.option(k, v)
            writer.save(f"{folder}/{name}")
        return seq, key, folder

    def commit(self, spark: SparkSession, staged: tuple[int, str, str]) -> None:
        """Make a staged folder current: a single appended log row."""
        seq, key, folder = staged
        row = spark.createDataFrame([(seq, key, folder, dt.datetime.now())], COMMIT_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self.log)

    def publish(self, spark: SparkSession, tables: dict[str, DataFrame], key: str = "") -> str:
        staged = self.stage(spark, tables, key)
        self.commit(spark, staged)
        return staged[2]
