"""Shared beginnings of conversations, as a trie with totals of every subtree.

A node stands for one sequence of first turns; the conversations that start
with it are its members. Nodes are found by hashes of turn sequences, so no
conversation is gathered in one place.

Subtree totals come from tree contraction. Each round rakes all leaves, which
add what they hold to their parents, and compresses unary chains: a random
set of nodes with one child, no two of them neighbours, hands its parent over
to that child. Either kind of tree, bushy or deep, shrinks by a constant share
in a round. The compressed nodes then get their totals back, last round first.

Defined cases: missing roles and texts are empty; a missing turn number comes
first; equal turn numbers are ordered by role and a hash of the text, and all
their rows are turns; rows without a conversation id are left out;
conversations without turns belong to the root only; without conversations
there is no root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotewise.functions.ranking import positions
from quotewise.llm.lookups import look_up
from quotewise.session import materialize

#: Turns of a conversation, and conversation ids of a node, that are handled as one piece.
TURNS_PER_PART, IDS_PER_PART = 1024, 4096
NO_MEMBERS = hashlib.sha256(b"").hexdigest()


def _sequence_keys(turns: DataFrame) -> DataFrame:
    """conv_id, depth, size and keys of every turn: (a, b) names the turns up to it, (up_a, up_b) those before.

    A key combines hashes of (depth, turn) by exclusive or, so long
    conversations can be summed up in parts.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    hashed = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", role.alias("role"), F.xxhash64(F.lit("a"), role, text).alias("x"),
        F.xxhash64(F.lit("b"), text, role).alias("y"), F.octet_length(text).cast("long").alias("size"),
    )
    order = [F.asc_nulls_first("turn"), F.asc("role"), F.asc("x"), F.asc("y")]
    placed = positions(hashed, order, "depth", group="conv_id").select(
        "conv_id", "depth", "size", F.xxhash64("depth", "x").alias("x"), F.xxhash64("y", "depth").alias("y"),
        F.floor(F.col("depth") / TURNS_PER_PART).alias("part"),
    )
    inside = Window.partitionBy("conv_id", "part").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("conv_id", "part").agg(F.bit_xor("x").alias("part_x"), F.bit_xor("y").alias("part_y"))
    parts = parts.select("conv_id", "part", *(F.coalesce(F.bit_xor(f"part_{c}").over(earlier), F.lit(0)).alias(f"before_{c}") for c in "xy"))
    key = lambda c: F.bit_xor(c).over(inside).bitwiseXOR(F.col(f"before_{c}"))
    keyed = placed.join(parts, ["conv_id", "part"]).select("conv_id", "depth", "size", "x", "y", key("x").alias("a"), key("y").alias("b"))
    return keyed.select("conv_id", "depth", "size", "a", "b", F.col("a").bitwiseXOR(F.col("x")).alias("up_a"), F.col("b").bitwiseXOR(F.col("y")).alias("up_b"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's joined id lists; a node's rows arrive one after the other."""
    key, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
            if (a, b) == key:
                digest.update(b",")
            else:
                if key is not None:
                    done.append((*key, digest.hexdigest()))
                key, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
        yield _digest_rows(done)
    if key is not None:
        yield _digest_rows([(*key, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    a, b, digests = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digests, pa.string())], names=["a", "b", "ends_sha256"])


def _ends(keyed: DataFrame) -> DataFrame:
    """a, b and ends_sha256 of every node at which a conversation ends."""
    last = keyed.groupBy("conv_id").agg(F.max_by(F.struct("a", "b"), "depth").alias("key")).select("conv_id", "key.*")
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")), ",")
    parts = last.groupBy("a", "b", F.floor(F.col("conv_id") / IDS_PER_PART).alias("part")).agg(ids.alias("ids"))
    return parts.repartition("a", "b").sortWithinPartitions("a", "b", "part").mapInArrow(_digests, "a long, b long, ends_sha256 string")


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """node and the sum of each of ``values`` over its subtree, itself included.

    ``tree`` holds node, parent (missing for roots), n_children and heir, the
    exclusive or of the children's numbers: with one child left, its number.
    ``extra`` columns hold what compressed nodes above a node owe to its parent.
    """
    extra = [f"extra_{v}" for v in values]
    none_yet = (F.lit(0).cast("long").alias(e) for e in extra)
    tree = tree.select("node", "parent", "n_children", F.coalesce("heir", F.lit(0)).alias("heir"), *values, *none_yet)
    raked, compressed, turn = [], [], 0
    while not tree.isEmpty():
        leaves = tree.filter("n_children = 0")
        raked.append(leaves.select("node", *values))
        given = leaves.filter("parent is not null").groupBy(F.col("parent").alias("to")).agg(
            F.count(F.lit(1)).alias("fewer"), F.bit_xor("node").alias("gone"), *(F.sum(F.col(v) + F.col(e)).alias(f"given_{v}") for v, e in zip(values, extra))
        )
        add = lambda v: (F.col(v) + F.coalesce(f"given_{v}", F.lit(0))).alias(v)
        rest = tree.filter("n_children > 0").join(given, F.col("node") == F.col("to"), "left").select(
            "node", "parent", (F.col("n_children") - F.coalesce("fewer", F.lit(0))).alias("n_children"),
            F.col("heir").bitwiseXOR(F.coalesce("gone", F.lit(0))).alias("heir"), *map(add, values), *extra,
        )
        drawn = (F.col("n_children") == 1) & F.col("parent").isNotNull() & (F.xxhash64("node", F.lit(turn)) % 2 == 0)
        rest = materialize(rest.withColumn("drawn", drawn), "trie-rest")

        below = rest.filter("not drawn").select(F.col("node").alias("heir"), *(F.col(e).alias(f"below_{e}") for e in extra))
        owed = [(F.col(v) + F.col(f"below_{e}")).alias(v) for v, e in zip(values, extra)]
        passed = [(F.col(v) + F.col(e)).alias(f"passed_{v}") for v, e in zip(values, extra)]
        gone = materialize(rest.filter("drawn").join(below, "heir").select("node", "parent", "heir", *owed, *passed), "trie-compressed")
        compressed.append(gone)
        none = [F.lit(None).cast("long")]
        changes = reduce(DataFrame.union, [
            gone.select("node", F.lit(True), *none * 2, *none * len(values)),
            gone.select("heir", F.lit(False), "parent", *none, *(f"passed_{v}" for v in values)),
            gone.select("parent", F.lit(False), *none, F.col("node").bitwiseXOR(F.col("heir")), *none * len(values)),
        ]).toDF("to", "left", "new_parent", "swap", *(f"more_{v}" for v in values))
        changes = changes.groupBy("to").agg(
            F.max("left").alias("left"), F.max("new_parent").alias("new_parent"), F.bit_xor("swap").alias("swap"), *(F.max(f"more_{v}").alias(f"more_{v}") for v in values)
        )
        tree = materialize(rest.join(changes, F.col("node") == F.col("to"), "left").filter("left is null or not left").select(
            "node", F.coalesce("new_parent", "parent").alias("parent"), "n_children", F.col("heir").bitwiseXOR(F.coalesce("swap", F.lit(0))).alias("heir"),
            *values, *((F.col(e) + F.coalesce(f"more_{v}", F.lit(0))).alias(e) for v, e in zip(values, extra)),
        ), "trie-left")
        turn += 1

    totals = reduce(DataFrame.union, raked) if raked else tree.select("node", *values)
    for gone in reversed(compressed):
        known = totals.select(F.col("node").alias("heir"), *(F.col(v).alias(f"below_{v}") for v in values))
        back = gone.join(known, "heir").select("node", *((F.col(v) + F.col(f"below_{v}")).alias(v) for v in values))
        totals = totals.union(materialize(back, "trie-expanded"))
    return totals


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``turns`` holds conv_id, turn, role and text; ``ids`` may name more
    conversations, such as those without turns. conv_id is a node's smallest
    member; saved_tokens counts the text bytes that need not be processed again
    when every node of the subtree is processed once for all its members.
    """
    keyed = _sequence_keys(turns)
    everyone = turns.select("conv_id") if ids is None else ids.select("conv_id").union(turns.select("conv_id"))
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    start = everyone.filter("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
    keyed = materialize(keyed.union(start.select("conv_id", zero, zero, zero, zero, none, none)), "trie-turns")
    nodes = keyed.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"),
        F.first("size").alias("size"), F.first("up_a").alias("up_a"), F.first("up_b").alias("up_b"),
    )
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()), "trie-nodes")
    children = nodes.filter("depth > 0").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(
        F.count(F.lit(1)).alias("n_children"), F.bit_xor("node").alias("heir")
    )
    nodes = materialize(nodes.join(children, ["a", "b"], "left").withColumn("n_children", F.coalesce("n_children", zero)), "trie-nodes")
    parents = nodes.filter("n_children > 0").select(
        F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children"
    )
    linked = look_up(nodes, parents, ["up_a", "up_b"], "n_children", ["node"])
    linked = materialize(linked.join(_ends(keyed), ["a", "b"], "left").drop("a", "b", "up_a", "up_b"), "trie-linked")
    saved = ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens")
    leaf = F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("n_leaves")
    totals = subtree_totals(linked.select("node", "parent", "n_children", "heir", leaf, saved), ["n_leaves", "saved_tokens"])
    return linked.join(totals, "node").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_MEMBERS)).alias("ends_sha256")
    )
