"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.session import materialize


def _contract(links: DataFrame, both_ways: bool) -> DataFrame:
    """Point the neighbours of every node at the smallest node among them and itself.

    ``both_ways`` moves the larger neighbours only (large star); otherwise the
    smaller neighbours and the node itself move (small star).
    """
    if both_ways:
        around = links.union(links.select("b", "a")).toDF("a", "b")
        low = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        moved = around.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        low = links.groupBy("a").agg(F.min("b").alias("low"))
        joined = links.join(low, "a")
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(joined.select("a", "low"))
    return moved.filter("a > b").distinct()


def connected_components(links: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, component) of every linked node except the smallest of each component.

    ``links`` holds pairs (a, b); ``known`` is an earlier result to extend.
    Every round writes its links to the shared folder, so a lost executor
    costs one round. Rounds grow with the logarithm of the component size.
    """
    old = known.select(F.col("doc_id").alias("a"), F.col("component").alias("b"))
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").union(old).distinct()
    links, before = materialize(links, "components"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("doc_id"), F.col("b").alias("component"))
        before = state
        links = materialize(_contract(_contract(links, True), False), "components")
