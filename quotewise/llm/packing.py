"""Packing token sequences into as few full-length training sequences as possible.

Texts become token ids with an end mark; only those longer than a sequence are
cut. The pieces are packed by best fit, largest first, in groups that one task
can hold. Sequences that are full or nearly so are done; the rest are items of
the next round, merged into fewer groups, until one group holds them all or a
round joins nothing any more.

Defined cases: a missing or empty text is its end mark alone; repeated rows
are documents of their own; a missing id stays missing; an empty table gives
an empty result.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.llm.token_ids import encoder
from quotewise.llm.words import byte_slices
from quotewise.session import materialize

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Sequences with this many free tokens or fewer are done.
NEARLY_FULL = 2
ITEMS_PER_GROUP = 200_000


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of every piece of at most ``capacity`` tokens."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        end = np.array([end_id], dtype="<u4").tobytes()
        for whole in batches:
            for batch in byte_slices(whole, "text", 1 << 20):
                ids, lengths = encode(pc.fill_null(batch.column("text"), ""))
                data, stops = memoryview(ids.astype("<u4").tobytes()), np.cumsum(lengths)
                rows = []
                for row, (first, last) in enumerate(zip((stops - lengths).tolist(), stops.tolist())):
                    for piece, start in enumerate(range(first, last + 1, capacity)):
                        stop = min(start + capacity, last + 1)
                        crc = zlib.crc32(data[4 * start : 4 * min(stop, last)])
                        rows.append((row, piece, start - first, stop - start, zlib.crc32(end, crc) if stop > last else crc))
                row, *columns = np.array(rows, dtype=np.int64).reshape(-1, 5).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row)), *map(pa.array, columns)], names=["doc_id", "piece", "start", "length", "ids_crc32"]
                )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(cut, "doc_id long, piece long, start long, length long, ids_crc32 long")


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every item, in the given order; each goes where it leaves the least room.

    Open bins are held by free room; the bits of one integer tell which amounts
    of room exist, so the best bin is found without a search.
    """
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
    exists, bins, offsets, n = 0, [], [], 0
    for size in sizes.tolist():
        fitting = exists >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            place = rooms[room].pop()
            if not rooms[room]:
                exists ^= 1 << room
        else:
            room, place, n = capacity, n, n + 1
        bins.append(place)
        offsets.append(capacity - room)
        left = room - size
        if left:
            rooms[left].append(place)
            exists |= 1 << left
    return np.array(bins, dtype=np.int64), np.array(offsets, dtype=np.int64)


def _packed_groups(items: DataFrame, capacity: int, groups: int, turn: int) -> DataFrame:
    """item, bin, shift (place in the bin) and filled (size of the bin) of items (item, size)."""

    def pack(key: tuple, held: pd.DataFrame) -> pd.DataFrame:
        held = held.sort_values(["size", "item"], ascending=[False, True], ignore_index=True)
        bins, shift = best_fit(held["size"].to_numpy(), capacity)
        filled = np.bincount(bins, held["size"]).astype(np.int64)[bins]
        # Numbers stay apart: a bin is named by the first item that it holds.
        first = held["item"].to_numpy()[np.unique(bins, return_index=True)[1]]
        return pd.DataFrame({"item": held["item"], "bin": first[bins], "shift": shift, "filled": filled})

    grouped = items.withColumn("group", F.pmod(F.xxhash64("item", F.lit(turn)), F.lit(groups)))
    return grouped.groupBy("group").applyInPandas(pack, "item long, bin long, shift long, filled long")


def pack_items(items: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """item, sequence_id and offset of items (item, size); every size is at most ``capacity``."""
    done = [items.filter(F.col("size") == capacity).select("item", F.col("item").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))]
    left = items.filter(F.col("size") < capacity).select("item", F.col("item").alias("bin"), F.lit(0).cast("long").alias("offset"), F.col("size").alias("filled"))
    n, turn = left.count(), 0
    while n:
        groups = -(-n // ITEMS_PER_GROUP)
        open_bins = left.filter("offset = 0").select(F.col("bin").alias("item"), F.col("filled").alias("size"))
        moved = materialize(_packed_groups(open_bins, capacity, groups, turn), "packed-bins").withColumnRenamed("item", "old")
        left = left.select("item", F.col("bin").alias("old"), "offset").join(moved, "old")
        left = materialize(left.select("item", "bin", (F.col("offset") + F.col("shift")).alias("offset"), "filled"), "packed-items")
        full = F.col("filled") >= capacity - NEARLY_FULL
        done.append(left.filter(full).select("item", F.col("bin").alias("sequence_id"), "offset"))
        left = left.filter(~full)
        before, n, turn = n, left.filter("offset = 0").count(), turn + 1
        if groups == 1 or n == before:
            break
    done.append(left.select("item", F.col("bin").alias("sequence_id"), "offset"))
    return reduce(DataFrame.union, done)


def packed_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Every piece of every document with its sequence and its place there."""
    pieces = token_pieces(docs, tokenizer, capacity, end_id).withColumn("item", F.monotonically_increasing_id())
    pieces = materialize(pieces, "token-pieces")
    placed = pack_items(pieces.select("item", F.col("length").alias("size")), capacity)
    return pieces.join(placed, "item").select(
        "doc_id", F.col("piece").cast("int"), "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The whole documents table as packed sequences; the default tokenizer lies in $TOKENIZER_DIR."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_pieces(spark.read.parquet(f"{base_dir}/documents.parquet"), tokenizer)
