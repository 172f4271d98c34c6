"""Language identification with error-correcting output codes.

Every language gets a codeword. For each bit of the codewords a binary linear
classifier over hashed character n-grams predicts the bit; decoding weighs
each bit's loss by the classifier's accuracy and chooses the codeword with the
least total loss. A small lead over the second codeword marks a text as
ambiguous.

Defined cases: missing texts and texts without a letter are ``und`` with score
0; with no labelled text every prediction is ``und``; with one language that
language is predicted; ties go to the first language in order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.llm.words import byte_slices, text_bytes

FEATURES = 2048
#: About this many labelled texts train the classifiers, shared evenly by the languages.
TRAINING_TEXTS = 8000
RIDGE = 1e-4
AMBIGUOUS_BELOW = 0.6
_WORDLIKE = re.compile(r"[^\W\d_]")

_FOLD = np.full(256, 32, dtype=np.uint32)
for _b in range(256):
    if chr(_b).isalpha() and _b < 128:
        _FOLD[_b] = _b | 32
    elif _b >= 128:
        _FOLD[_b] = _b


def has_letter(text: str) -> bool:
    """Whether a text holds a letter; signs such as fractions, which count as word characters, are none."""
    return any(found[0].isalpha() for found in _WORDLIKE.finditer(text))


def ngram_profile(column: pa.Array) -> np.ndarray:
    """One row per text: square-rooted shares of hashed byte trigrams, letters only."""
    raw, offsets = text_bytes(column)
    folded = _FOLD[raw]
    out = np.zeros((len(offsets) - 1, FEATURES), dtype=np.float32)
    if len(folded) < 3:
        return out
    grams = folded[:-2] | folded[1:-1] << np.uint32(8) | folded[2:] << np.uint32(16)
    blank = (folded[1:-1] == 32) & ((folded[:-2] == 32) | (folded[2:] == 32))
    slots = np.where(blank, np.uint32(0), 1 + (grams * np.uint32(2654435761) >> np.uint32(8)) % np.uint32(FEATURES - 1))
    for row, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
        if b - a >= 3:
            counts = np.bincount(slots[a : b - 2], minlength=FEATURES)
            counts[0] = 0
            out[row] = np.sqrt(counts / max(1, counts.sum()))
    return out


def codewords(n: int) -> np.ndarray:
    """n codewords of +1 and -1 with a large least distance, the best of many seeded draws."""
    bits = max(7, 4 * int(np.ceil(np.log2(max(2, n)))) + 3)
    rng, best, best_distance = np.random.default_rng(11), None, -1
    for _ in range(300):
        code = rng.choice([-1, 1], size=(n, bits))
        if n > 1 and (abs(code.sum(axis=0)) == n).any():
            continue
        distance = min((int((code[i + 1 :] != code[i]).sum(axis=1).min()) for i in range(n - 1)), default=bits)
        if distance > best_distance:
            best, best_distance = code, distance
    return best if best is not None else np.where(np.arange(bits) % n == np.arange(n)[:, None], 1, -1)


class LanguageModel(NamedTuple):
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray  # (FEATURES + 1, bits); the last row is the intercept
    trust: np.ndarray  # per bit

    def predict(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index of the nearest codeword, score): the score compares it with all codewords."""
        margins = profiles @ self.weights[:-1] + self.weights[-1]
        loss = np.zeros((len(profiles), len(self.languages)))
        for k, word in enumerate(self.code):
            loss[:, k] = (np.exp(-3 * np.clip(margins * word, -2, 2)) * self.trust).sum(axis=1)
        likely = np.exp(-(loss - loss.min(axis=1, keepdims=True)))
        return loss.argmin(axis=1), 1 / likely.sum(axis=1)


def fit(profiles: np.ndarray, labels: list[str]) -> LanguageModel | None:
    """Ridge classifiers for every codeword bit, languages weighted alike."""
    languages = sorted(set(labels))
    if not languages:
        return None
    truth = np.searchsorted(np.array(languages), np.array(labels))
    code = codewords(len(languages))
    x = np.hstack([profiles, np.ones((len(profiles), 1), np.float32)])
    weight = (1 / np.bincount(truth))[truth][:, None].astype(np.float32) / len(languages)
    y = code[truth].astype(np.float32)
    gram = x.T @ (x * weight) + RIDGE * np.eye(x.shape[1], dtype=np.float32)
    weights = np.linalg.solve(gram.astype(np.float64), x.T @ (y * weight)).astype(np.float32)
    accuracy = ((np.sign(x @ weights) == y) * weight).sum(axis=0)
    return LanguageModel(languages, code, weights, np.clip(2 * accuracy - 1, 0.05, 1))


def _profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in byte_slices(whole, "text"):
            rows = [p.tobytes() for p in ngram_profile(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(rows, pa.binary())], names=["lang", "profile"])


def train(labelled: DataFrame, texts: int = TRAINING_TEXTS) -> LanguageModel | None:
    """Fit on about ``texts`` rows of (doc_id, text, lang), drawn by a hash of the id."""
    labelled = labelled.filter("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*(F.lit(v) for k, n in sizes.items() for v in (k, min(1.0, texts / len(sizes) / n))))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_000)) / 1_000_000 < share[F.col("lang")]
    sample = labelled.filter(drawn).select("lang", "text").mapInArrow(_profile_batches, "lang string, profile binary")
    rows = sorted((r["lang"], bytes(r["profile"])) for r in sample.collect())
    return fit(np.frombuffer(b"".join(p for _, p in rows), np.float32).reshape(-1, FEATURES), [lang for lang, _ in rows])


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred, score and ambiguous for every document row."""
    # Plain values: executors may not have this module.
    shared = docs.sparkSession.sparkContext.broadcast(None if model is None else tuple(model))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = None if shared.value is None else LanguageModel(*shared.value)
        for whole in batches:
            for batch in byte_slices(whole, "text", 2 << 20):
                column = batch.column("text")
                names, score = np.full(len(column), "und", dtype=object), np.zeros(len(column))
                lettered = np.array([t is not None and has_letter(t) for t in column.to_pylist()], dtype=bool)
                if model is not None and lettered.any():
                    chosen, likely = model.predict(ngram_profile(column)[lettered])
                    names[lettered] = np.array(model.languages, dtype=object)[chosen]
                    score[lettered] = likely
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score), pa.array(score < AMBIGUOUS_BELOW)],
                    names=["doc_id", "lang_pred", "score", "ambiguous"],
                )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(predict, "doc_id long, lang_pred string, score double, ambiguous boolean")


def fold(folds: int) -> Column:
    """A stable fold number of each document id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Languages of the whole documents table; a third of the documents is held out of training."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    model = train(docs.filter(fold(3) != 1))
    found = identify(docs, model)
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score", "ambiguous")
