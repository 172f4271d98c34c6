"""Small made-up documents for the corpus tests, with missing, empty, repeated and very long texts."""

from __future__ import annotations

import random

SYLLABLES = "ka lo mi ran tu ves po shi gar ne dol fi".split()


def prose(seed: int, n: int) -> str:
    """Invented words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n))


def documents(spark, rows):
    """(doc_id, text, source) rows as a documents table with an extra column whose name operators use inside."""
    full = [(i, t, "en", s, None if t is None else len(t), "x") for i, t, s in rows]
    return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long, sketch string")


def odd_rows():
    long = prose(1, 30_000)
    words = prose(2, 200).split()
    near = " ".join(words[:100] + ["changed"] + words[101:])
    return [
        (1, None, "a"),
        (2, "", None),
        (3, "  \n\t ", "b"),
        (4, long, "a"),
        (5, long, "b"),
        (6, " ".join(words), "c"),
        (7, near, "d"),
        (8, "Two words", None),
        (9, "two WORDS", "e"),
        (10, prose(3, 150), "a"),
        (11, prose(4, 150), "a"),
    ]
