"""Mixing sources to target weights with a low-discrepancy schedule.

Golden-ratio points walk through the cumulative source shares, so every
stretch of the schedule holds the sources in nearly their target shares. The
slots of a source are ranked; slot r takes the r-th block of equally many
words from the source's shuffled documents, starting over when the source is
used up. No source is taken more than ``MOST_REPEATS`` times.

Defined cases: missing texts have no words; documents without a source form
one source, the last; sources without words get nothing; repeated rows are
documents of their own; reruns give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotewise.functions.ranking import positions
from quotewise.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
BLOCK_WORDS = 1024
#: Consecutive Fibonacci numbers; their ratio is the golden ratio to 18 digits.
POINT_STEP, POINT_CYCLE = 1836311903, 2971215073
#: Large groups are ranked and summed in parts: of so many slots, and so many document buckets.
SLOTS_PER_PART, BUCKETS = 8192, 4096
#: Cells of the unit interval in which points and shares meet.
GRID = 4096


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """source, number, source_size, target and quota (whole words to take) of each source.

    Sources in code point order weigh ``weights``, repeating. All words are
    shared out by weight; what exceeds ``most`` times a source's size is
    shared again among the others until none is above.
    """
    sources = positions(sized.groupBy("source").agg(F.sum("size").alias("source_size")), [F.asc_nulls_last("source")], "number")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") - 1).cast("int") % len(weights) + 1)
    sources = materialize(sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * most), "mix-sources")
    total, per_weight = sources.agg(F.sum("source_size")).first()[0] or 0, -1.0
    full = lambda: F.col("weight") * per_weight >= F.col("most")
    while True:  # the words per unit of weight only rise, and stop once no source becomes full
        filled, free = sources.agg(F.sum(F.when(full(), F.col("most"))), F.sum(F.when(~full(), F.col("weight")))).first()
        raised = (total - (filled or 0)) / free if free else per_weight
        if raised <= per_weight:
            break
        per_weight = raised
    target = F.least(F.col("weight") * F.lit(max(per_weight, 0.0)), F.col("most")).cast("double")
    return sources.select("source", "number", "source_size", target.alias("target"), F.round(target).cast("long").alias("quota"))


def _earlier_sum(df: DataFrame, value: str, group: list[str], part: str, order: list[str], name: str) -> DataFrame:
    """Sum of ``value`` over the earlier rows of a group, in the order of ``part`` and then ``order``.

    Parts are summed first, so a group of any size is spread over many tasks.
    """
    before = lambda by, order: Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    parts = df.groupBy(*group, part).agg(F.sum(value).alias("_sum"))
    parts = parts.select(*group, part, F.coalesce(F.sum("_sum").over(before(group, [part])), F.lit(0)).alias("_before"))
    inside = F.coalesce(F.sum(value).over(before([*group, part], order)), F.lit(0))
    return df.withColumn("_inside", inside).join(parts, [*group, part]).withColumn(name, F.col("_before") + F.col("_inside")).drop("_before", "_inside")


def schedule(targets: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """slot, number (of the source) and block (its rank among the source's slots).

    A source whose last slots miss the schedule, a few at most, gets them at its end.
    """
    slots = -(-(targets.agg(F.sum("quota")).first()[0] or 0) // block)
    total = max(1.0, targets.agg(F.sum("target")).first()[0] or 0.0)
    shares = _earlier_sum(targets.withColumn("part", F.floor(F.col("number") / 1000)), "target", [], "part", ["number"], "low")
    shares = shares.select("number", (F.col("low") / total).alias("low"), ((F.col("low") + F.col("target")) / total).alias("high"))
    cell = lambda c: F.floor(F.col(c) * GRID)
    shares = shares.filter("high > low").withColumn("cell", F.explode(F.sequence(cell("low"), cell("high"))))
    point = F.col("id") % POINT_CYCLE * POINT_STEP % POINT_CYCLE / POINT_CYCLE
    drawn = targets.sparkSession.range(slots).select(F.col("id").alias("slot"), point.alias("point")).withColumn("cell", cell("point"))
    drawn = drawn.join(shares, "cell").filter("point >= low and point < high").select("slot", "number", F.lit(1).alias("one"))
    drawn = drawn.withColumn("part", F.floor(F.col("slot") / SLOTS_PER_PART))
    ranked = materialize(_earlier_sum(drawn, "one", ["number"], "part", ["slot"], "block").select("slot", "number", "block"), "mix-slots")
    needed = targets.select("number", F.ceil(F.col("quota") / block).alias("needed"))
    missing = (
        needed.join(ranked.groupBy("number").agg(F.count(F.lit(1)).alias("got")), "number", "left")
        .withColumn("got", F.coalesce("got", F.lit(0)))
        .filter("got < needed")
        .select("number", F.explode(F.sequence("got", F.col("needed") - 1)).alias("block"))
    )
    within = ranked.join(needed, "number").filter("block < needed").select("slot", "number", "block")
    return within.union(missing.select(F.col("block") + slots, "number", "block"))


def _same_row() -> Column:
    """A number that rows of equal id, source and text share."""
    return F.xxhash64("doc_id", "source", "text")


def _sized(docs: DataFrame) -> DataFrame:
    """doc_id, source and size of every row, with a row number of its own."""
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), size.alias("size"), _same_row().alias("same_row"))
    return materialize(sized.withColumn("row", F.monotonically_increasing_id()), "mix-sizes")


def mix_pieces(sized: DataFrame, targets: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """The mix: slot, row, first_word and words of every piece of a document that it takes."""
    docs = sized.filter("size > 0").join(targets.select("source", "number", "source_size", "quota"), sized["source"].eqNullSafe(targets["source"]))
    docs = docs.select("row", "size", "number", "source_size", "quota", F.xxhash64("doc_id", "size").alias("shuffle"))
    docs = docs.withColumn("part", F.pmod("shuffle", F.lit(BUCKETS)))
    docs = _earlier_sum(docs, "size", ["number"], "part", ["shuffle", "row"], "offset")
    repeats = F.explode(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1)))
    taken = (
        docs.withColumn("repeat", repeats)
        .withColumn("start", F.col("repeat") * F.col("source_size") + F.col("offset"))
        .withColumn("stop", F.least(F.col("start") + F.col("size"), "quota"))
        .filter("start < stop")
        .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((F.col("stop") - 1) / block))))
    )
    low, high = F.greatest("start", F.col("block") * block), F.least("stop", (F.col("block") + 1) * block)
    return taken.join(schedule(targets, block), ["number", "block"]).select(
        "slot", "row", (low - F.col("start")).alias("first_word"), (high - low).alias("words")
    )


def _mixed_rows(docs: DataFrame) -> DataFrame:
    sized = _sized(docs)
    targets = materialize(source_targets(sized), "mix-targets")
    taken = mix_pieces(sized, targets).groupBy("row").agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
    return sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).join(taken, "row", "left")


def mixture(docs: DataFrame) -> DataFrame:
    """Per document row: doc_id, size, source_size, target, taken and first_slot.

    ``taken`` counts the words that the mix takes, repeats included;
    ``first_slot`` is the place in the schedule where the document first
    appears, missing if it does not. Read by ``first_slot``, every stretch of
    the mix holds the sources in nearly their target shares.
    """
    taken = F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    return _mixed_rows(docs).select("doc_id", "size", "source_size", "target", taken, "first_slot")


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mix of the whole documents table."""
    return mixture(spark.read.parquet(f"{base_dir}/documents.parquet"))


def in_mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that the mix takes words from, with size, target, taken and first_slot.

    Equal rows stay together and add up what is taken of them. A column of the
    documents with one of the new names keeps its own values.
    """
    new = _mixed_rows(docs).filter("taken > 0").groupBy("same_row").agg(
        F.max("size").alias("size"), F.max("target").alias("target"), F.sum("taken").alias("taken"), F.min("first_slot").alias("first_slot")
    )
    new = new.select(F.struct(*new.columns[1:]).alias("_mix"), F.col("same_row").alias("_same_row"))
    added = [c for c in ("size", "target", "taken", "first_slot") if c not in docs.columns]
    joined = docs.withColumn("_row", _same_row()).join(new, F.col("_row") == F.col("_same_row"))
    return joined.select(*docs.columns, *(F.col("_mix")[c].alias(c) for c in added))
