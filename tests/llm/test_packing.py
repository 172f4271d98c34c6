"""Packed sequences: exact token pieces, no gaps, and few sequences."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from rows import documents, odd_rows, prose

from quotewise.llm import packing, token_ids


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def plain_ids(path, text):
    import tokenizers

    return tokenizers.Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_whole_encoding(name, monkeypatch):
    monkeypatch.setattr(token_ids, "REMEMBERED_WORDS", 50)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = ["", "  ", "A b́ ́c", "<|endoftext|>x <|startoftext|> it's 'S 12", "ΣΑΣ ΣΑΣ\x1c\x85　e", prose(2, 400), "tab\tand\nline", "a¬b ¬ c ¶ d"]
    encode = token_ids.encoder(path)
    for part in (texts[:3], texts, texts[2:]):
        ids, lengths = encode(pa.array(part))
        assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == [plain_ids(path, t) for t in part]


def test_pieces_are_whole_and_gapless(spark, tokenizer):
    rows = [r for r in odd_rows() if r[0] != 5] + [(30, prose(30, 40), "a"), (30, prose(30, 40), "a"), (None, prose(31, 40), "a")]
    found = packing.packed_pieces(documents(spark, rows), tokenizer, 512).collect()
    want = []
    for i, text, _ in rows:
        ids = np.array([*plain_ids(tokenizer, text), 1], "<u4")
        want += [(i, k // 512, k, len(ids[k : k + 512]), zlib.crc32(ids[k : k + 512].tobytes())) for k in range(0, len(ids), 512)]
    assert sorted((tuple(r)[:5] for r in found), key=str) == sorted(want, key=str)
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for held in sequences.values():
        stop = 0
        for offset, length in sorted(held):
            assert offset == stop
            stop += length
        assert stop <= 512
    assert packing.packed_pieces(documents(spark, []), tokenizer).count() == 0


def test_several_rounds_pack_nearly_as_one(spark, monkeypatch):
    monkeypatch.setattr(packing, "ITEMS_PER_GROUP", 60)
    rng = random.Random(9)
    sizes = [rng.choice([rng.randint(1, 60), rng.randint(1, 100)]) for _ in range(700)] + [100, 100]
    found = packing.pack_items(spark.createDataFrame(list(enumerate(sizes)), "item long, size long"), 100).collect()
    filled = defaultdict(int)
    for r in found:
        filled[r.sequence_id] += sizes[r.item]
    assert len(found) == len(sizes) and max(filled.values()) <= 100
    assert len(filled) <= 1.03 * sum(sizes) / 100 + 1


def test_items_over_half_a_sequence_stay_alone(spark, monkeypatch):
    monkeypatch.setattr(packing, "ITEMS_PER_GROUP", 5)
    found = packing.pack_items(spark.createDataFrame([(i, 60) for i in range(30)], "item long, size long"), 100).collect()
    assert len({r.sequence_id for r in found}) == 30 and {r.offset for r in found} == {0}


def test_best_fit_takes_the_fullest_bin_that_fits():
    bins, offsets = packing.best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert bins.tolist() == [0, 1, 0, 1, 1] and offsets.tolist() == [0, 0, 6, 5, 8]
