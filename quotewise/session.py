"""Session helpers: the shared work folder and the settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that publish tables or cut lineage write below it, so every executor
    sees the same files. It must be set by whoever owns the session.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a shared folder before running jobs"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when none is set."""
    if not (spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()):
        spark.sparkContext.setCheckpointDir(fallback)
    return shared_dir(spark)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, never-used folder below the shared folder (one per run)."""
    return f"{shared_dir(spark)}/quotewise/{name}/run-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet to a new folder below the shared folder and read it back.

    Used where one intermediate feeds several actions (a gate check and the
    result, or the grid of a backtest): it is computed once, and a lost
    executor re-reads the files instead of recomputing the lineage. Parquet
    keeps the columns typed and lets later scans prune and push filters.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
