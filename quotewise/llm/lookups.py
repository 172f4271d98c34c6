"""Joins with per-key values that stay even when a few keys hold most of the rows."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.session import materialize

#: A key is frequent when it holds more than one row in so many; there are always fewer such keys.
SHARE = 1000


def look_up(rows: DataFrame, table: DataFrame, keys: list[str], weight: str, spread_by: list[str]) -> DataFrame:
    """Left join of ``rows`` with ``table``, which has one row per key; missing keys are equal.

    ``weight`` tells how many rows hold a key. The fewer than ``SHARE`` frequent
    keys are broadcast, whatever the size of the table, and their rows are dealt
    by ``spread_by``; all others meet their key's values by a shuffle.
    """
    table = materialize(table, "lookup")
    values = [c for c in table.columns if c not in keys and c != weight]
    total = table.agg(F.sum(weight)).first()[0] or 0
    frequent = F.col(weight) * SHARE > total
    side = lambda df, prefix: df.select(
        *(F.col(c).alias(f"{prefix}{c}") for c in [*keys, *values]), F.lit(0).alias(f"{prefix}found")
    )
    same = lambda prefix: reduce(and_, (F.col(c).eqNullSafe(F.col(f"{prefix}{c}")) for c in keys))
    marked = rows.join(F.broadcast(side(table.filter(frequent), "_hot_")), same("_hot_"), "left")
    marked = marked.withColumn("_deal", F.when(F.col("_hot_found").isNull(), 0).otherwise(1 + F.pmod(F.xxhash64(*spread_by), F.lit(1 << 20))))
    rest = side(table.filter(~frequent), "_rest_")
    joined = marked.join(rest, same("_rest_") & (F.col("_deal") == F.col("_rest_found")), "left")
    pick = lambda c: F.when(F.col("_hot_found").isNotNull(), F.col(f"_hot_{c}")).otherwise(F.col(f"_rest_{c}")).alias(c)
    return joined.select(*rows.columns, *map(pick, values))
