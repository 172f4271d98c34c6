"""Distributed positions and ranks over a total order.

``Window.orderBy`` without a partition moves every row into one task. These
helpers range-partition the rows instead, number them inside each range
partition, and add the row counts of the earlier partitions, which form a
table of at most one row per (shuffle partition, group). Nothing passes
through a single task or the Spark driver.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotewise.session import materialize


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def positions(
    df: DataFrame,
    order: list[Column],
    name: str = "position",
    group: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Append 1-based row numbers in ``order`` (within ``group`` when given).

    ``order`` must be total (end with a unique tie-break) for stable numbers.
    """
    n = num_partitions or _partitions(df)
    keys = ([F.col(group).asc_nulls_first()] if group else []) + list(order)
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    # monotonically_increasing_id is (partition << 33) + index inside the partition.
    numbered = ranged.withColumn("_local", F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33) + 1).drop("_mono")
    # Written once: both reads below see the same partition boundaries.
    local = materialize(numbered, "positions")
    by = ["_part"] + ([group] if group else [])
    sizes = local.groupBy(*by).agg(F.count(F.lit(1)).alias("_size"), F.min("_local").alias("_first"))
    earlier = Window.partitionBy(*([group] if group else [])).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # A group may start inside a partition: leave out the rows of earlier groups there.
    start = F.lit(1) if group is None else F.col("_first")
    offset = F.coalesce(F.sum("_size").over(earlier), F.lit(0)) - start + 1
    offsets = sizes.select(*(F.col(c).alias(f"_of{c}") for c in by), offset.alias("_offset"))
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_of{c}")) for c in by))
    out = local.join(offsets, same).withColumn(name, (F.col("_local") + F.col("_offset")).cast("long"))
    return out.select(*df.columns, name)


def rank_desc(df: DataFrame, value: str, tie: str, name: str = "rank") -> DataFrame:
    """rank = 1 + rows with a strictly higher ``value``; ties share; NULL stays NULL."""
    numbered = positions(df, [F.col(value).desc_nulls_last(), F.col(tie).asc()], "_pos")
    firsts = numbered.filter(F.col(value).isNotNull()).groupBy(value).agg(F.min("_pos").alias("_first"))
    ranked = numbered.join(firsts, value, "left")
    return ranked.withColumn(name, F.col("_first").cast("long")).drop("_pos", "_first")
