"""Near-duplicate documents by banded MinHash with sequential Bayesian verification.

Documents are sets of 5-word shingles. Documents with equal sets form one
class; only one document per class goes on. MinHash bands propose candidate
pairs, a Bayesian test on small signature batches drops pairs whose
similarity is too unlikely to reach the threshold, and the survivors are
confirmed on their full sets. The confirmed links' connected components are
the duplicate groups.

Large groups of near copies are never expanded into all pairs. Every document
of a bucket is first compared with one hub, the document that shares buckets
with the most others and so tends to be the text the rest were copied from.
Documents that end up in one component need no further comparison. Between
components, a pair is compared only if it can reach the threshold at all. Two
bounds tell: shingles that a document shares with no other one, and bitmaps of
the shingle sets, whose lone bits stand for shingles that the partner lacks.
Both bounds are exact, so no link between components is lost.

Defined cases: texts without words have an empty set and are linked with
nothing; rows without an id get no component and are kept; repeated rows of
one id share its component; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.llm.components import connected_components
from quotewise.llm.lookups import look_up
from quotewise.llm.words import SPACED, byte_slices, mix, powers, split_words
from quotewise.session import materialize

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
#: A pair at the threshold shares no band with probability (1 - 0.75**6)**50, about 6e-5.
BANDS, BAND_ROWS = 50, 6
#: Signature entries compared by the Bayesian test, one byte each, and the entries per batch.
SKETCH, SKETCH_BATCH = 300, 50
#: Pairs are dropped when their similarity reaches the threshold with less than this probability.
MISS_PROBABILITY = 1e-6
#: Bands of the first round that compares documents with hubs only; the second round takes all.
HUB_BANDS = 12
#: 64-bit words of a shingle set's bitmap. Long texts fill it and are bounded less tightly.
BITMAP_WORDS = 16

#: Documents of a bucket that the others meet in one task; larger buckets are split.
BUCKET_SHARE = 256

#: Pairs that one task confirms, until there are so many tasks that each takes more.
PAIRS_PER_TASK, MOST_TASKS = 5_000, 10_000

_rng = np.random.default_rng(7)
_XOR = _rng.integers(0, 2**63, BANDS * BAND_ROWS, dtype=np.uint64)[:, None]
_MULTIPLY = (_rng.integers(0, 2**63, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1))[:, None]
_BLOCK = 2048


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each text's sorted distinct shingle hashes; a text of fewer words is one shingle."""
    words = split_words(column, SPACED)
    h, first = words.hashes, words.first
    factor = powers(0xD1342543DE82EF95, size)
    rolled = np.zeros(max(0, len(h) - size + 1), dtype=np.uint64)
    for k in range(size):
        rolled += h[k : k + len(rolled)] * factor[k]
    rolled = mix(rolled)
    out = []
    for start, stop in zip(first[:-1], first[1:]):
        n = stop - start
        if n >= size:
            out.append(np.unique(rolled[start : stop - size + 1]))
        elif n:
            short = np.uint64(n)
            for k in range(n):
                short = mix(np.array([short ^ h[start + k]], dtype=np.uint64))[0]
            out.append(np.array([short], dtype=np.uint64))
        else:
            out.append(h[:0])
    return out


def _set_id(shingles: np.ndarray) -> bytes:
    return np.array([shingles.sum(), mix(shingles).sum()], dtype=np.uint64).tobytes()


def _minima(shingles: np.ndarray) -> np.ndarray:
    low = np.full(BANDS * BAND_ROWS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(shingles), _BLOCK):
        np.minimum(low, ((shingles[i : i + _BLOCK] ^ _XOR) * _MULTIPLY).min(axis=1), out=low)
    return low


def _bitmap(shingles: np.ndarray) -> np.ndarray:
    """One bit per shingle, at a place that its hash names."""
    bits = np.zeros(64 * BITMAP_WORDS, dtype=bool)
    bits[shingles % np.uint64(64 * BITMAP_WORDS)] = True
    return np.packbits(bits).view(np.int64)


def _signature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factor = powers(0xA0761D6478BD642F, BAND_ROWS)
    number = np.arange(BANDS, dtype=np.uint64) * np.uint64(0xE7037ED1A0B428DB)
    for whole in batches:
        for batch in byte_slices(whole, "text"):
            sizes, sets, bands, sketches, bitmaps = [], [], [], [], []
            for s in shingle_sets(batch.column("text")):
                sizes.append(len(s))
                if len(s) == 0:
                    sets.append(None), bands.append(None), sketches.append(None), bitmaps.append(None)
                    continue
                sets.append(_set_id(s))
                low = mix(_minima(s))
                bands.append(mix((low.reshape(BANDS, BAND_ROWS) * factor).sum(axis=1) + number).view(np.int64))
                bitmaps.append(_bitmap(s))
                sketches.append((low[:SKETCH] & np.uint64(255)).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(sets, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                    pa.array(sketches, pa.binary()),
                    pa.array(bitmaps, pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "set_id", "bands", "sketch", "bitmap"],
            )


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_id (equal for equal sets), band keys, one-byte sketch and bitmap."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _signature_batches,
        "doc_id long, n_shingles long, set_id binary, bands array<bigint>, sketch binary, bitmap array<bigint>",
    )


def least_matches(threshold: float = THRESHOLD_PERCENT / 100, miss: float = MISS_PROBABILITY) -> list[int]:
    """Per signature batch, the fewest matches so far that keep a pair alive.

    With a uniform prior on the similarity s, an entry matches with
    probability s + (1 - s) / 256. A pair is dropped when the posterior
    probability of s >= threshold is below ``miss``.
    """
    s = (np.arange(20_000) + 0.5) / 20_000
    log_hit, log_other = np.log(s + (1 - s) / 256), np.log((1 - s) * 255 / 256)
    least = []
    for n in range(SKETCH_BATCH, SKETCH + 1, SKETCH_BATCH):
        m = 0
        while m < n:
            density = np.exp((w := m * log_hit + (n - m) * log_other) - w.max())
            if density[s >= threshold].sum() >= miss * density.sum():
                break
            m += 1
        least.append(m)
    return least


def _likely_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    least = least_matches()
    for batch in batches:
        if batch.num_rows == 0:
            continue
        a, b = (
            np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, SKETCH) for c in ("sketch_a", "sketch_b")
        )
        alive, matches = np.arange(len(a)), np.zeros(len(a), dtype=np.int64)
        for k, needed in enumerate(least):
            part = slice(k * SKETCH_BATCH, (k + 1) * SKETCH_BATCH)
            matches[alive] += (a[alive, part] == b[alive, part]).sum(axis=1)
            alive = alive[matches[alive] >= needed]
        keep = pa.array(alive)
        yield pa.RecordBatch.from_arrays(
            [batch.column("a").take(keep), batch.column("b").take(keep), pa.array(matches[alive])], names=["a", "b", "matches"]
        )


def likely_pairs(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (a, b) that pass the sequential Bayesian test, with their matches."""
    side = lambda c: sketches.select(F.col("doc_id").alias(c), F.col("sketch").alias(f"sketch_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_likely_batches, "a long, b long, matches long")


def _repeated_sets(column: pa.Array) -> list[np.ndarray]:
    """Each text's shingle set, computed once per distinct text."""
    coded = pc.fill_null(column, "").dictionary_encode()
    sets = shingle_sets(coded.dictionary)
    return [sets[k] for k in coded.indices.to_pylist()]


def _confirmed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for half in byte_slices(whole, "text_a", 1 << 20):
            for batch in byte_slices(half, "text_b", 1 << 20):
                keep = []
                for x, y in zip(_repeated_sets(batch.column("text_a")), _repeated_sets(batch.column("text_b"))):
                    shared = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * shared >= THRESHOLD_PERCENT * (len(x) + len(y) - shared))
                yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def confirmed_pairs(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the threshold."""
    pairs = materialize(pairs.select("a", "b"), "near-pairs")
    # Written, so that Spark knows the size when it chooses the join.
    ids = materialize(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "near-pair-ids")
    n = pairs.count()
    # Pairs are few bytes but much work: spread them by number, not by size.
    pairs = pairs.repartition(min(MOST_TASKS, 1 + n // PAIRS_PER_TASK), "a", "b")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(ids, "doc_id", "left_semi")
    side = lambda c: texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_confirmed_batches, "a long, b long")


def popularity(banded: DataFrame) -> DataFrame:
    """doc_id and the summed sizes of its buckets, for documents in buckets of three or more."""
    placed = banded.select("doc_id", F.explode(F.slice("bands", 1, HUB_BANDS)).alias("key"))
    sizes = placed.groupBy("key").agg(F.count(F.lit(1)).alias("size")).filter("size > 2")
    return placed.join(sizes, "key").groupBy("doc_id").agg(F.sum("size").alias("popularity"))


def _members(banded: DataFrame, popular: DataFrame, stars: DataFrame, bands: int) -> DataFrame:
    """(key, doc_id, component, popularity) of every document in its first ``bands`` bands."""
    placed = banded.join(popular, "doc_id", "left").join(stars, "doc_id", "left")
    return placed.select(
        "doc_id",
        F.coalesce("component", "doc_id").alias("component"),
        F.coalesce("popularity", F.lit(0)).alias("popularity"),
        F.explode(F.slice("bands", 1, bands)).alias("key"),
    )


def _hubs(members: DataFrame) -> DataFrame:
    """The most popular document of each bucket that holds several components."""
    hubs = members.groupBy("key").agg(
        F.max(F.struct("popularity", "doc_id", "component")).alias("hub"),
        F.min("component").alias("low"),
        F.max("component").alias("high"),
        F.count(F.lit(1)).alias("bucket_size"),
    )
    return hubs.filter("low < high").select(
        "key", F.col("hub.doc_id").alias("hub"), F.col("hub.component").alias("hub_component"), "bucket_size"
    )


def _hub_pairs(members: DataFrame) -> DataFrame:
    """Each document b with the hub a of its bucket, unless both are in one component."""
    apart = members.join(_hubs(members), "key").filter("component <> hub_component")
    return apart.select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()


def _shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in byte_slices(whole, "text", 1 << 20):
            sets = shingle_sets(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([_set_id(s) for s in sets], pa.binary()),
                    pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                ],
                names=["doc_id", "set_id", "shingles"],
            )


def shared_sizes(texts: DataFrame, sets: DataFrame) -> DataFrame:
    """doc_id, its set size, and how many of its shingles occur in another row of ``texts``.

    ``sets`` holds doc_id, set_id and n_shingles. An id with several sets gets
    the smallest size and the largest shared count, which keeps bounds safe.
    """
    held = texts.mapInArrow(_shingle_batches, "doc_id long, set_id binary, shingles array<bigint>").select(
        "doc_id", F.xxhash64("set_id").alias("set"), F.explode("shingles").alias("shingle")
    )
    once = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("doc_id"), F.min("set").alias("set"))
    alone = once.filter("n = 1").groupBy("doc_id", "set").agg(F.count(F.lit(1)).alias("alone"))
    counted = sets.withColumn("set", F.xxhash64("set_id")).join(alone, ["doc_id", "set"], "left")
    shared = F.col("n_shingles") - F.coalesce("alone", F.lit(0))
    return counted.groupBy("doc_id").agg(F.min("n_shingles").alias("size"), F.max(shared).alias("shared"))


def _most_shared(a: str, b: str) -> Column:
    """The most shingles that rows with the column prefixes ``a`` and ``b`` can have in common.

    ``hidden`` counts a set's shingles beyond the bits that are set. Bits set
    on one side only stand for at least one shingle each that the other lacks.
    """
    both = reduce(add, (F.bit_count(F.col(f"{a}bitmap")[i].bitwiseAND(F.col(f"{b}bitmap")[i])) for i in range(BITMAP_WORDS)))
    return F.least(f"{a}hidden", f"{b}hidden") + both


def _pairs_between_components(members: DataFrame, docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Every pair of a bucket in different components that can reach the threshold."""
    mixed = materialize(members.join(_hubs(members), "key"), "near-apart")
    ids = mixed.select("doc_id").distinct()
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(ids, "doc_id", "left_semi")
    held = sets.join(ids, "doc_id", "left_semi")
    sizes = shared_sizes(texts, held.drop("bitmap")).filter(f"100 * shared >= {THRESHOLD_PERCENT} * size").drop("size")
    hidden = F.col("n_shingles") - reduce(add, (F.bit_count(F.col("bitmap")[i]) for i in range(BITMAP_WORDS)))
    # An id with several sets appears once with each of them.
    open_sets = held.select("doc_id", F.col("n_shingles").alias("size"), "bitmap", hidden.alias("hidden")).join(sizes, "doc_id")
    rest = materialize(mixed.join(open_sets, "doc_id"), "near-open")
    # One side of a pair is outside the hub's component, so that component is never joined with itself.
    shares = F.ceil(F.col("bucket_size") / BUCKET_SHARE)
    outside = rest.filter("component <> hub_component").select(
        "key", F.pmod(F.xxhash64("doc_id"), shares).alias("share"), *(F.col(c).alias(f"other_{c}") for c in ("doc_id", "component", "size", "shared", "bitmap", "hidden"))
    )
    least_shared = F.ceil(THRESHOLD_PERCENT * (F.col("size") + F.col("other_size")) / (100 + THRESHOLD_PERCENT) - 1e-6)
    possible = (F.least("shared", "other_shared") >= least_shared) & (_most_shared("", "other_") >= least_shared)
    # Few bytes but much work: as many tasks as the rows ask for, not as the bytes do.
    rest = rest.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), shares - 1)))
    tasks = min(MOST_TASKS, 1 + rest.count() // PAIRS_PER_TASK)
    met = rest.repartition(tasks, "key", "share").join(outside.repartition(tasks, "key", "share"), ["key", "share"])
    pairs = met.filter((F.col("component") != F.col("other_component")) & possible)
    return pairs.select(F.least("doc_id", "other_doc_id").alias("a"), F.greatest("doc_id", "other_doc_id").alias("b")).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id (smallest id of the group) and kept, one row per document row."""
    signed = materialize(signatures(docs), "near-signatures")
    with_id = signed.filter("doc_id is not null")
    # Texts without words have no set; their class has no leader.
    leader = F.min(F.when(F.col("n_shingles") > 0, F.col("doc_id"))).alias("leader")
    classes = materialize(signed.groupBy("set_id").agg(leader, F.count(F.lit(1)).alias("n")), "near-classes")
    leaders = classes.filter("leader is not null").select(F.col("leader").alias("doc_id"), "set_id")
    one_each = with_id.join(leaders, ["doc_id", "set_id"], "left_semi").dropDuplicates(["doc_id", "set_id"])
    sketches = one_each.select("doc_id", "sketch")
    banded = one_each.select("doc_id", "bands")
    popular = materialize(popularity(banded), "near-popularity")

    stars = docs.sparkSession.createDataFrame([], "doc_id long, component long")
    for bands in (HUB_BANDS, BANDS):
        likely = likely_pairs(_hub_pairs(_members(banded, popular, stars, bands)), sketches)
        # A document is confirmed with its likeliest hub only; later steps see to the rest.
        nearest = likely.groupBy("b").agg(F.max_by("a", F.struct("matches", "a")).alias("a"))
        stars = connected_components(confirmed_pairs(nearest, docs), stars)
    sets = one_each.select("doc_id", "set_id", "n_shingles", "bitmap")
    pairs = _pairs_between_components(_members(banded, popular, stars, BANDS), docs, sets)
    stars = connected_components(confirmed_pairs(likely_pairs(pairs, sketches), docs), stars)

    grouped = classes.join(stars.withColumnRenamed("doc_id", "leader"), "leader", "left").select(
        "set_id", "n", F.coalesce("component", "leader").alias("component")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        look_up(signed.select("doc_id", "n_shingles", "set_id"), grouped, ["set_id"], "n", ["doc_id"])
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that represent their near-duplicate group, with their columns."""
    dropped = near_duplicates(docs).filter("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
