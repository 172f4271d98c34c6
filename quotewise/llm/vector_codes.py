"""Short codes of vectors: per part of a vector the nearest entry of a learned codebook.

A vector's components become integers and are cut into ``PARTS`` equal parts.
Each part position has a codebook of ``ENTRIES`` entries, refined by Lloyd's
rounds. Vectors are grouped once into blocks with a cover tree per part
position; in every round whole subtrees go to their nearest entry by the
triangle inequality, and only the ambiguous ones are compared point by point.
Per-entry sums leave the tasks, never vectors.

Defined cases: vectors that are missing or hold missing or non-finite
components are left out; shorter vectors are filled up with zeros to the
longest one, and all to a multiple of ``PARTS``; integers are held to
+-``LARGEST`` so that squared distances stay exact; fewer vectors than entries
give smaller codebooks; repeated rows are rows of their own; missing labels
count as one label; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.llm import cover_tree
from quotewise.llm.lookups import look_up
from quotewise.session import materialize

PARTS, ENTRIES, ROUNDS = 8, 16, 6
SCALE = 4096
LARGEST = 1 << 22
BLOCK_ROWS = 4096

_TREE = "order:array<int>,points:array<int>,start:array<int>,stop:array<int>,radius:array<double>,child:array<int>,children:array<int>"
_TREE_TYPE = pa.struct(
    [(name.split(":")[0], pa.list_(pa.float64() if "double" in name else pa.int32())) for name in _TREE.split(",")]
)


def integer_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id, label and values (integers, all of one length) of the usable vectors."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kept = embeddings.filter(F.col("embedding").isNotNull() & whole)
    longest = kept.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(1, -(-longest // PARTS)) * PARTS
    integer = lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * SCALE))).cast("int")
    filled = F.concat(F.transform("embedding", integer), F.array_repeat(F.lit(0), F.lit(width) - F.size("embedding")))
    return kept.select(F.col("vec_id").cast("long"), "label", filled.alias("values"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, BLOCK_ROWS):
            batch = whole.slice(at, BLOCK_ROWS)
            values = batch.column("values").flatten().to_numpy().reshape(batch.num_rows, PARTS, -1).astype(np.float64)
            trees = []
            for part in range(PARTS):
                tree = cover_tree.build(values[:, part])
                trees.append(tree._replace(points=tree.points.ravel())._asdict())
            one = pa.array([0, batch.num_rows], pa.int32())
            held = [pa.ListArray.from_arrays(one, batch.column(c)) for c in ("vec_id", "label")]
            yield pa.RecordBatch.from_arrays([*held, pa.array([trees], pa.list_(_TREE_TYPE))], names=["vec_id", "label", "trees"])


def tree_blocks(vectors: DataFrame) -> DataFrame:
    """vec_id, label (lists) and the cover tree of each part position, a row per block of vectors."""
    label = dict(vectors.dtypes)["label"]
    return vectors.mapInArrow(_blocks, f"vec_id array<bigint>, label array<{label}>, trees array<struct<{_TREE}>>")


def _trees(batch: pa.RecordBatch, row: int) -> Iterator[cover_tree.Tree]:
    for held in batch.column("trees")[row].values:
        fields = [held[name].values.to_numpy() for name in cover_tree.Tree._fields]
        tree = cover_tree.Tree(*fields)
        yield tree._replace(points=tree.points.reshape(len(tree.order), -1).astype(np.float64))


def refined(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The (parts, entries, components) codebooks after one round; unused entries stay."""
    parts, entries, width = books.shape

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                for part, tree in enumerate(_trees(batch, row)):
                    whole, places, nearest = cover_tree.assign(tree, books[part].astype(np.float64))
                    points = tree.points.astype(np.int64)
                    if whole:
                        start, stop, entry = np.array(whole).T
                        cumulated = np.zeros((len(points) + 1, width), np.int64)
                        np.cumsum(points, axis=0, out=cumulated[1:])
                        np.add.at(sums[part], entry, cumulated[stop] - cumulated[start])
                        np.add.at(counts[part], entry, stop - start)
                    np.add.at(sums[part], nearest, points[places])
                    np.add.at(counts[part], nearest, 1)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
            names=["part", "entry", "n", "total"],
        )

    summed = blocks.select("trees").mapInArrow(total, "part long, entry long, n long, total array<bigint>")
    summed = summed.groupBy("part", "entry").agg(F.sum("n").alias("n"), *(F.sum(F.col("total")[i]).alias(f"c{i}") for i in range(width)))
    new = books.copy()
    for row in summed.collect():  # at most one row per codebook entry
        new[row["part"], row["entry"]] = [row[f"c{i}"] // row["n"] for i in range(width)]
    return new


def coded(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    """vec_id, label, code (two hex digits per part) and error (squared distance) of every vector."""
    names = np.array([f"{entry:02x}" for entry in range(books.shape[1])], dtype=object)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, labels = batch.column("vec_id")[row].values, batch.column("label")[row].values
                code, error = np.full(len(ids), "", dtype=object), np.zeros(len(ids), np.int64)
                for part, tree in enumerate(_trees(batch, row)):
                    whole, places, nearest = cover_tree.assign(tree, books[part].astype(np.float64))
                    entry = np.zeros(len(ids), np.int64)
                    for start, stop, one in whole:
                        entry[start:stop] = one
                    entry[places] = nearest
                    code[tree.order] += names[entry]
                    error[tree.order] += ((tree.points.astype(np.int64) - books[part][entry]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [ids, labels, pa.array(code, pa.string()), pa.array(error)], names=["vec_id", "label", "code", "error"]
                )

    label = dict(blocks.dtypes)["label"].removeprefix("array<").removesuffix(">")
    return blocks.mapInArrow(encode, f"vec_id long, label {label}, code string, error long")


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' components by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def vector_codes(embeddings: DataFrame) -> DataFrame:
    """vec_id, code, error, label_error (summed over equal labels) and codebooks_sha256 per usable vector."""
    vectors = integer_vectors(embeddings)
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "values").limit(ENTRIES).collect()
    if not first:
        empty = "vec_id long, code string, error long, label_error long, codebooks_sha256 string"
        return embeddings.sparkSession.createDataFrame([], empty)
    books = np.array([r["values"] for r in first], np.int64).reshape(len(first), PARTS, -1).transpose(1, 0, 2)
    blocks = materialize(tree_blocks(vectors), "vector-trees")
    for _ in range(ROUNDS):
        books = refined(blocks, books)
    codes = materialize(coded(blocks, books), "vector-codes")
    by_label = codes.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.sum("error").alias("label_error"))
    joined = look_up(codes, by_label, ["label"], "n", ["vec_id"])
    return joined.select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))


def coded_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes of the whole embeddings table."""
    return vector_codes(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
