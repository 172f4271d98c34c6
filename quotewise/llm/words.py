"""Words of many texts at once, as NumPy arrays over an Arrow string column.

Texts are cut into words at single-byte separators, so the work runs on the
column's UTF-8 buffer: no Python string is made per word. Each word gets a
64-bit hash of its lower-cased (A-Z only) bytes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_rng = np.random.default_rng(20240229)
BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
for _upper in range(ord("A"), ord("Z") + 1):
    BYTE_CODES[_upper] = BYTE_CODES[_upper + 32]
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)


def _class(separators) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


#: Words are runs of anything but ASCII white space.
SPACED = _class([0x20, *range(0x09, 0x0E)])
#: Words are runs of digits, letters and non-ASCII characters.
ALPHANUMERIC = _class([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


class Words(NamedTuple):
    """All words of a column: hashes, first byte and byte length, and each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    first: np.ndarray  # len(texts) + 1 entries


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; missing texts are empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if len(offsets) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scrambler of 64-bit values."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = 1 << max(12, (n - 1).bit_length())
        known = np.full(size, base, dtype=np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if size <= 1 << 22:
            _powers[base] = known
    return known[:n]


def split_words(column: pa.Array, word_bytes: np.ndarray) -> Words:
    """The words of every text; ``word_bytes`` tells which bytes belong to words."""
    raw, offsets = text_bytes(column)
    n = len(raw)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64))
    inside = word_bytes[raw]
    edge = np.ones(n + 1, dtype=bool)
    edge[1:n] = ~inside[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(inside & edge[:n])
    edge[:n] = ~inside
    edge[n] = True
    edge[offsets] = True
    ends = np.flatnonzero(inside & edge[1:]) + 1
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODES[raw] * powers(BASE, n), out=total[1:])
    hashes = (total[ends] - total[starts]) * powers(BASE_INVERSE, n)[starts]
    return Words(mix(hashes), starts, ends - starts, np.searchsorted(starts, offsets))


def word_hash(word: str, word_bytes: np.ndarray = ALPHANUMERIC) -> int:
    """The hash ``split_words`` gives to one word."""
    return int(split_words(pa.array([word]), word_bytes).hashes[0])


def byte_slices(batch: pa.RecordBatch, column: str, limit: int = 4 << 20):
    """Cut a batch into slices of about ``limit`` bytes of text, one row at least."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
