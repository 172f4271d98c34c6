"""Token ids of whole texts, as one flat array per batch.

Tokenizers that drop white space give every word the same tokens wherever it
stands. Their texts are cut into words and each distinct word is encoded once;
a task remembers the words it has seen. New words are encoded many at a time,
as one text in which a rare sign marks their ends, because a call costs more
than a short word does. Other tokenizers get whole texts.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words that a task remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000
#: Signs that may mark the ends of words; the first that is a single token does.
MARKS = "¬¦¶§|"
WORDS_PER_CALL = 128


def gathered(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """start .. start + length - 1 of every range, one after the other."""
    before = np.cumsum(length) - length
    return np.repeat(start - before, length) + np.arange(length.sum())


def _flat(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(encoded), np.uint32), np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4


def encoder(path: str) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """A function from texts to (ids, number of ids per text) under a ``tokenizers`` file.

    No special tokens are added and nothing is cut or padded; special strings
    inside texts are read as the library reads them by default.
    """
    # The tasks of an executor already use all its cores.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    import tokenizers

    model = tokenizers.Tokenizer.from_file(path)
    model.no_truncation()
    model.no_padding()
    encode = lambda texts: [array("I", e.ids).tobytes() for e in model.encode_batch_fast(texts, add_special_tokens=False)]
    spaced = any(c.isspace() for token in model.get_added_tokens_decoder().values() for c in token.content)
    if spaced or encode([" \t\n"])[0]:
        return lambda texts: _flat(encode(texts.to_pylist()))
    marks = {mark: ids for mark in MARKS if len(ids := encode([mark])[0]) == 4}
    mark = next(iter(marks), "")

    def encode_words(words: list[str]) -> list[bytes]:
        if not mark:
            return encode(words)
        groups = [words[i : i + WORDS_PER_CALL] for i in range(0, len(words), WORDS_PER_CALL)]
        encoded = []
        for group, ids in zip(groups, encode([f" {mark} ".join(group) for group in groups])):
            ends = np.flatnonzero(np.frombuffer(ids, np.uint32) == np.frombuffer(marks[mark], np.uint32)) * 4
            if len(ends) == len(group) - 1:
                encoded += [ids[i:j] for i, j in zip([0, *(ends + 4).tolist()], [*ends.tolist(), len(ids)])]
            else:  # a word holds the mark itself
                encoded += encode(group)
        return encoded

    known: dict[str, bytes] = {}

    def by_word(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        split = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        words = split.flatten().dictionary_encode()
        names = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in names if w not in known]
        if len(known) + len(new) > REMEMBERED_WORDS:
            known.clear()
            new = names
        known.update(zip(new, encode_words(new)))
        ids, lengths = _flat([known[w] for w in names])
        codes = words.indices.to_numpy()
        each = lengths[codes]
        first = np.cumsum(lengths) - lengths
        before = np.concatenate([[0], np.cumsum(each)])
        return ids[gathered(first[codes], each)], np.diff(before[split.offsets.to_numpy() - split.offsets[0].as_py()])

    return by_word
