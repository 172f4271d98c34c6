"""Order MinHash fingerprints: text signatures sensitive to edit distance.

A text is a sequence of short word pieces. Its k-mers of consecutive pieces
are numbered by occurrence, so repeats count. Hashes deal the numbered k-mers
to ``BINS`` bins; each bin selects its two smallest k-mers, keeps them in text
order and hashes the ordered pair. Texts that share long passages in the same
order agree in many bins.

Everything is built-in column functions; the work is linear in the text apart
from two sorts of its k-mer hashes.

Defined cases: missing texts count as empty; a text without words has an
empty fingerprint, which is fully like another empty one and unlike any
other; equal texts have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE = r"\S{1,12}"
BINS = 64
#: Low bits of packed hashes that hold a position; no string has more pieces.
POSITION_BITS = 31
_POSITION = (1 << POSITION_BITS) - 1
#: A hash has its bin (6 bits) above 26 further bits.
BIN_SHIFT = 26
_HASH = BINS * (1 << BIN_SHIFT) - 1


def _indexes(n: Column) -> Column:
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def _pack(value: Column, position: Column) -> Column:
    """Bin and hash above, position below; sorts by bin, then hash, then position."""
    return F.shiftleft(value.bitwiseAND(F.lit(_HASH)), POSITION_BITS).bitwiseOR(position.bitwiseAND(F.lit(_POSITION)))


def _marks(packed: str) -> Column:
    """Indexes of a sorted packed array where a bin starts or a k-mer repeats the one before.

    One subtraction tells both from the usual change of hash inside a bin:
    the difference bits are 0 for a repeat and reach into the bin for a start.
    """
    change = lambda i: F.shiftrightunsigned(F.get(packed, i).bitwiseXOR(F.get(packed, i - 1)), POSITION_BITS)
    return F.filter(_indexes(F.size(packed)), lambda i: (i == 0) | (F.shiftrightunsigned(change(i) - 1, BIN_SHIFT) != 0))


def _bin(x: Column) -> Column:
    return F.shiftrightunsigned(x, POSITION_BITS + BIN_SHIFT)


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Append ``name``: the fingerprint of column ``text`` as an array of (bin, pair hash) codes.

    Arrays that a lambda indexes are named in it more than once or lie in an
    earlier step, so they are computed once per text.
    """
    kmer = lambda w, i: F.xxhash64(w, F.get("_pieces", i + 1), F.get("_pieces", i + 2))
    df = df.withColumn("_pieces", F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), F.lit(0)))
    df = df.withColumn("_first", F.sort_array(F.transform("_pieces", lambda w, i: _pack(kmer(w, i), i.cast("long")))))
    df = df.withColumn("_found", _marks("_first")).drop("_pieces")

    # Repeats leave the array and come back hashed with their occurrence number.
    value = lambda x: F.shiftrightunsigned(x, POSITION_BITS)
    repeats = F.filter("_found", lambda i: (i > 0) & (value(F.get("_first", i)) == value(F.get("_first", i - 1))))
    df = df.withColumn("_repeats", repeats)
    breaks = lambda j: (j == 0) | (F.get("_repeats", j) - F.get("_repeats", j - 1) != 1)
    df = df.withColumn("_runs", F.filter(_indexes(F.size("_repeats")), breaks))
    run = lambda start, j: F.sequence(F.lit(1), F.coalesce(F.get("_runs", j + 1), F.size("_repeats")) - start)
    df = df.withColumn("_again", F.transform("_repeats", lambda i: F.get("_first", i)))
    numbered = F.zip_with("_again", F.flatten(F.transform("_runs", run)), lambda x, n: _pack(F.xxhash64(value(x), n), x))
    dealt = F.when(F.size("_repeats") == 0, F.col("_first")).otherwise(
        F.sort_array(F.concat(F.array_except("_first", "_again"), numbered))
    )
    df = df.withColumn("_dealt", dealt)
    df = df.withColumn("_starts", F.when(F.size("_repeats") == 0, F.col("_found")).otherwise(_marks("_dealt")))

    def code(i: Column) -> Column:
        a, b = F.get("_dealt", i), F.get("_dealt", i + 1)
        b = F.when(_bin(a) == _bin(b), b)
        swap = b.bitwiseAND(F.lit(_POSITION)) < a.bitwiseAND(F.lit(_POSITION))
        pair = F.when(swap, F.xxhash64(value(b), value(a))).otherwise(F.xxhash64(value(a), value(b)))
        return F.shiftleft(_bin(a), 16).bitwiseOR(pair.bitwiseAND(F.lit(0xFFFF))).cast("int")

    return df.withColumn(name, F.transform("_starts", code)).drop("_first", "_found", "_repeats", "_runs", "_again", "_dealt", "_starts")


def fingerprint_text(codes: str) -> Column:
    """The fingerprint as a string: six hexadecimal digits per bin that has k-mers."""
    return F.array_join(F.transform(codes, lambda c: F.lpad(F.lower(F.hex(c)), 6, "0")), "")


def likeness(a: str, b: str) -> Column:
    """Estimated share of two texts that is common and in the same order, 0 to 1.

    Of the bins in use, a share p agrees. Both k-mers of a bin must be common
    for that, so sqrt(p) estimates the Jaccard similarity j of the numbered
    k-mers, and 2 j / (1 + j) the common share.
    """
    bins = lambda c: F.transform(c, lambda x: F.shiftright(x, 16))
    used = F.size(F.array_union(bins(a), bins(b)))
    j = F.sqrt(F.size(F.array_intersect(a, b)) / used)
    return F.when(used == 0, F.lit(1.0)).otherwise(2 * j / (1 + j))
