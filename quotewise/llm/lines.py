"""Removal of boilerplate lines that spread over many sites.

Every line's hash gets a HyperLogLog sketch of the sites it occurs on; the
sketches merge by aggregation. Lines whose estimate lies near the threshold
are counted exactly. A line on ``LEAST_SITES`` sites or more stays in the
document with the smallest id that holds it and is removed everywhere else.

Defined cases: lines are compared in lower case with white space collapsed;
a line of fewer than ``LEAST_WORDS`` words is often clean text, so it counts only
together with the line before or after it, blank lines left out, and goes where
such a pair is on ``LEAST_SITES`` sites and in an earlier document; a missing source is a site of
its own; documents without an id keep their text; missing and empty texts
stay as they are; a line that repeats inside its first document stays there.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.session import materialize

LEAST_SITES = 5
LEAST_WORDS = 3
#: White space inside a line that is not a single plain space.
ODD_SPACE = r"[\h\r\f\x0B]{2,}|[\h\r\f\x0B&&[^ ]]"
#: Three words or so in scripts that put no spaces between words.
UNSPACED = (
    r"(?:[\p{IsHan}\p{IsHiragana}\p{IsKatakana}][^\p{IsHan}\p{IsHiragana}\p{IsKatakana}]*+){6}"
    r"|(?:[\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}][^\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]*+){12}"
)
#: Sketches of 2**10 registers: estimates err by about 3 %.
REGISTERS_LOG2 = 10
BAND = 4 * 1.04 / 2 ** (REGISTERS_LOG2 / 2)


def _held_lines(text: Column) -> Column:
    """(at, hash, whole) of every line that is not blank; ``whole`` lines have ``LEAST_WORDS`` words or more."""
    plain = F.split(F.regexp_replace(F.lower(text), ODD_SPACE, " "), "\n")

    def mark(x: Column, i: Column) -> Column:
        whole = (F.substring_index(x, " ", LEAST_WORDS - 1) != x) | x.rlike(UNSPACED)
        return F.struct(i.alias("at"), F.when(x != "", F.xxhash64(x)).alias("hash"), whole.alias("whole"))

    return F.filter(F.transform(F.transform(plain, lambda x: F.trim(x)), mark), lambda x: x["hash"].isNotNull())


def _line_keys(held: Column) -> Column:
    """(at, keys) per held line: its own hash, or for a short line one with each neighbour."""
    before = F.concat(F.array(F.lit(None).cast("long")), held["hash"])
    after = F.slice(held["hash"], 2, F.size(held))
    beside = F.slice(F.arrays_zip(held.alias("line"), before.alias("before"), after.alias("after")), 1, F.size(held))

    def keys(x: Column) -> Column:
        own = x["line"]["hash"]
        pairs = F.array(F.when(x["before"].isNotNull(), F.xxhash64(x["before"], own)), F.when(x["after"].isNotNull(), F.xxhash64(own, x["after"])))
        return F.struct(x["line"]["at"].alias("at"), F.when(x["line"]["whole"], F.array(own)).otherwise(pairs).alias("keys"))

    return F.transform(beside, keys)


def _keyed_lines(docs: DataFrame) -> DataFrame:
    """doc_id, site and hash of every line or pair of lines, written once for the passes over them."""
    site = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    held = docs.filter("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long"), F.xxhash64(site).alias("site"), _held_lines(F.col("text").cast("string")).alias("held")
    )
    keyed = held.select("doc_id", "site", F.explode(F.flatten(_line_keys(F.col("held"))["keys"])).alias("line"))
    return materialize(keyed.filter("line is not null"), "line-keys")


def boilerplate_lines(lines: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """(line, keeper): hashes of lines on many sites and the smallest document id that has each."""
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(REGISTERS_LOG2))).alias("sites"), F.min("doc_id").alias("keeper")
    )
    band = math.ceil(least_sites * BAND)
    spread = materialize(spread.filter(F.col("sites") >= least_sites - band), "line-spread")
    near = F.col("sites") <= least_sites + band
    counted = (
        lines.join(spread.filter(near).select("line"), "line", "left_semi")
        .groupBy("line", "site").agg(F.min("doc_id").alias("keeper"))
        .groupBy("line").agg(F.count(F.lit(1)).alias("sites"), F.min("keeper").alias("keeper"))
        .filter(F.col("sites") >= least_sites)
    )
    return spread.filter(~near).select("line", "keeper").union(counted.select("line", "keeper"))


def _shortened(docs: DataFrame, least_sites: int) -> DataFrame:
    """row (all other columns of a document), text without boilerplate lines, n_lines and n_removed."""
    keyed = _keyed_lines(docs)
    held = keyed.join(boilerplate_lines(keyed, least_sites), "line").filter("doc_id <> keeper")
    removed = held.groupBy("doc_id").agg(F.collect_set("line").alias("removed"))
    row = F.struct(*(c for c in docs.columns if c != "text")).alias("row")
    texts = docs.select(row, F.col("text").cast("string"), F.col("doc_id").cast("long")).join(removed, "doc_id", "left")
    shortened = F.col("removed").isNotNull()
    gone = F.filter(_line_keys(F.col("held")), lambda x: F.arrays_overlap(x["keys"], F.col("removed")))["at"]
    kept = F.filter("lines", lambda x, i: ~F.array_contains("gone", i))
    return (
        texts.withColumn("lines", F.split("text", "\n"))
        .withColumn("held", F.when(shortened, _held_lines(F.col("text"))))
        .withColumn("gone", F.when(shortened, gone))
        .withColumn("kept", F.when(shortened, kept))
        .withColumn("n_lines", F.coalesce(F.size("lines"), F.lit(0)).cast("long"))
        .withColumn("n_removed", F.coalesce(F.col("n_lines") - F.size("kept"), F.lit(0)).cast("long"))
        .select("row", F.coalesce(F.array_join("kept", "\n"), "text").alias("text"), "n_lines", "n_removed")
    )


def _columns(docs: DataFrame, leave_out: tuple[str, ...] = ()) -> list[Column]:
    return [F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c not in leave_out]


def without_boilerplate(docs: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """The documents' columns with shortened texts, and n_lines and n_removed, which replace columns of these names."""
    counts = ("n_lines", "n_removed")
    return _shortened(docs, least_sites).select(*_columns(docs, counts), *counts)


def documents_without_boilerplate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole documents table without cross-site boilerplate lines."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return without_boilerplate(docs).select("doc_id", "n_lines", "n_removed", "text")


def shortened_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents without boilerplate lines; those made of nothing else go."""
    # Written first: a filter on the new texts would compute every line expression again.
    left = materialize(_shortened(docs, LEAST_SITES), "shortened-documents")
    return left.filter("n_removed = 0 or trim(text) <> ''").select(_columns(docs))
