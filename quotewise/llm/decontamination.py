"""Benchmark passages inside documents, found with one Aho-Corasick automaton.

Test questions and answers are normalised to lower-case words. Every run of
``WINDOW_WORDS`` consecutive words of an item is a pattern; an item of fewer
words is one pattern. The automaton scans each normalised document once, and
matches are mapped back to word numbers and to byte offsets of the original
text.

Defined cases: texts without words are clean; an item without words has no
pattern; repeated items count once; an empty benchmark leaves every document
clean; repeated document rows each get their own result row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.llm.words import ALPHANUMERIC, byte_slices, split_words, text_bytes
from quotewise.session import materialize

WINDOW_WORDS = 10
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Pattern characters per automaton. A larger benchmark is split over several scans.
AUTOMATON_CHARS = 4_000_000

SPANS = "array<struct<first_word:bigint,end_word:bigint,first_byte:bigint,end_byte:bigint>>"
_SPAN = pa.struct([(n, pa.int64()) for n in ("first_word", "end_word", "first_byte", "end_byte")])


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """(window, items): each pattern with the ids, as strings, of the items that hold it."""
    lower = F.translate(F.col("text").cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)).alias("words")
    ).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW_WORDS + 1, F.lit(1)))
    windows = F.transform(starts, lambda i: F.array_join(F.slice("words", i, WINDOW_WORDS), " "))
    return (
        words.select("item_id", F.explode(windows).alias("window"))
        .groupBy("window")
        .agg(F.collect_set("item_id").alias("items"))
    )


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _scanner(patterns) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A batch function that scans texts for the broadcast (window, items) patterns."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, items, sizes = ahocorasick.Automaton(), [], []
        for k, (window, ids) in enumerate(patterns.value):
            automaton.add_word(f" {window} ", k)
            items.append(ids)
            sizes.append(window.count(" ") + 1)
        automaton.make_automaton()
        for whole in batches:
            for batch in byte_slices(whole, "text"):
                yield _scan_batch(batch, automaton if items else None, items, sizes)

    return scan


def _normalised(column: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """Each text's lower-case words, one space after each."""
    raw, offsets = text_bytes(column)
    inside = ALPHANUMERIC[raw]
    after = np.zeros(len(raw), dtype=bool)
    after[1:] = inside[:-1]
    after[offsets[:-1][offsets[:-1] < len(raw)]] = False
    keep = inside | after
    flat = np.where(inside, _LOWER[raw], 32).astype(np.uint8)[keep].tobytes()
    ends = np.concatenate([[0], np.cumsum(keep)])[offsets]
    return [flat[a:b] for a, b in zip(ends[:-1], ends[1:])], offsets


def _scan_batch(batch: pa.RecordBatch, automaton, items: list[list[str]], sizes: list[int]) -> pa.RecordBatch:
    column = batch.column("text")
    words = split_words(column, ALPHANUMERIC)
    texts, offsets = _normalised(column)
    spans, found = [], []
    for row, text in enumerate(texts):
        ranges, ids = [], set()
        if automaton is not None and text:
            text = f" {text.decode()} "
            seen, upto = 0, 0
            for end, k in automaton.iter(text):
                upto += text.count(" ", seen, end)
                seen = end
                stop = upto  # words that end before this space
                start = stop - sizes[k]
                ids.update(items[k])
                while ranges and start <= ranges[-1][1]:
                    last = ranges.pop()
                    start, stop = min(start, last[0]), max(stop, last[1])
                ranges.append((start, stop))
        at = words.first[row]
        spans.append(
            [
                {
                    "first_word": a,
                    "end_word": b,
                    "first_byte": int(words.starts[at + a] - offsets[row]),
                    "end_byte": int(words.starts[at + b - 1] + words.lengths[at + b - 1] - offsets[row]),
                }
                for a, b in ranges
            ]
        )
        found.append(sorted(ids))
    return pa.RecordBatch.from_arrays(
        [
            batch.column("doc_id"),
            batch.column("text_id"),
            pa.array(np.diff(words.first), pa.int64()),
            pa.array(spans, pa.list_(_SPAN)),
            pa.array(found, pa.list_(pa.string())),
        ],
        names=["doc_id", "text_id", "n_words", "spans", "items"],
    )


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, text_id, n_words, spans (word and byte ranges of matches) and items, per document row."""
    spark = docs.sparkSession
    windows = materialize(benchmark_windows(benchmark), "benchmark-windows")
    chars = windows.agg(F.sum(F.length("window") + 2)).first()[0] or 0
    scans = max(1, -(-chars // AUTOMATON_CHARS))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("text_id"))
    result = None
    for k in range(scans):
        rows = windows.filter(F.pmod(F.xxhash64("window"), F.lit(scans)) == k).collect()
        patterns = spark.sparkContext.broadcast([(r["window"], r["items"]) for r in rows])
        part = texts.mapInArrow(
            _scanner(patterns), f"doc_id long, text_id long, n_words long, spans {SPANS}, items array<string>"
        )
        if result is None:
            result = part
            continue
        more = part.filter(F.size("spans") > 0).dropDuplicates(["doc_id", "text_id"])
        more = more.select(*(F.col(c).alias(f"more_{c}") for c in ("doc_id", "text_id", "spans", "items")))
        same = F.col("doc_id").eqNullSafe(F.col("more_doc_id")) & (F.col("text_id") == F.col("more_text_id"))
        joined = result.join(more, same, "left")
        both = [F.concat(c, F.coalesce(f"more_{c}", F.array().cast(t))).alias(c) for c, t in (("spans", SPANS), ("items", "array<string>"))]
        result = joined.select("doc_id", "text_id", "n_words", *both)
    return result


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document row: words, words inside benchmark passages, the items found and the verdict."""
    hit_words = F.flatten(F.transform("spans", lambda s: F.sequence(s["first_word"], s["end_word"] - 1)))
    return (
        benchmark_passages(docs, benchmark)
        .select(
            "doc_id",
            "n_words",
            F.size(F.array_distinct(hit_words)).cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct("items")).alias("items"),
        )
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            F.size("items").cast("long").alias("n_items"),
            F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
            (F.col("n_hit") > 0).alias("contaminated"),
        )
    )


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark contamination of the whole documents table."""
    read = lambda t: spark.read.parquet(f"{base_dir}/{t}.parquet")
    return contamination(read("documents"), read("benchmark"))


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that hold no benchmark passage, with their columns."""
    found = benchmark_passages(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet")).filter(F.size("spans") > 0)
    hit = found.select(F.col("doc_id").alias("_hit_id"), F.col("text_id").alias("_hit_text")).distinct()
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_hit_id")) & (F.xxhash64("text") == F.col("_hit_text"))
    return docs.join(hit, same, "left_anti").select(docs.columns)
