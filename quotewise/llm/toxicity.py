"""Toxicity of texts: gradient-boosted trees over dense text features, calibrated isotonically.

The features are densities, none depends on text length: words and word
stems of a learned lexicon and of a small fixed one, lexicon words near a
second-person pronoun, capitals, punctuation, and words obscured by digits or
symbols. One part of the labelled documents teaches the lexicon, one the
trees, one the calibration, so none of them judges texts it has seen.

Defined cases: missing and empty texts have all features 0 and get the score
that belongs to them; without labels of both kinds every text scores the
share of toxic labels (0 when there is none).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from quotewise.llm.language import fold
from quotewise.llm.words import ALPHANUMERIC, BASE, BYTE_CODES, Words, byte_slices, mix, powers, split_words, text_bytes, word_hash
from quotewise.session import materialize

INSULTS = "clown disgusting dumb fool garbage idiot loser moron pathetic scum stupid trash ugly worthless".split()
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine tu te toi ton ta tes vous votre vos ti tus usted ustedes vosotros".split()
#: Labelled documents used at most (about), drawn by a hash of the id. They also bound the learned lexicon.
TRAINING_TEXTS = 30_000
#: Bytes of text whose features are computed at once; they take about 55 times as much memory.
SLICE_BYTES = 1 << 20
#: A lexicon entry occurs in this many labelled texts at least, this many times as often in toxic ones.
LEAST_TEXTS, LEAST_RATIO = 3, 8.0
STEM_BYTES = (4, 5, 6)
NEAR_WORDS = 5
FEATURES = ["learned", "stems", "insults", "addressed", "learned_any", "stems_any", "capitals", "shouted", "exclaimed", "punctuation", "obscured", "word_length"]


def _stems(raw: np.ndarray, words: Words) -> np.ndarray:
    """Hashes of each word's first bytes, a row per length; words not longer have none (0)."""
    out = np.zeros((len(STEM_BYTES), len(words.hashes)), dtype=np.uint64)
    for row, size in zip(out, STEM_BYTES):
        long = words.lengths > size
        at = words.starts[long]
        value = np.full(len(at), size, dtype=np.uint64)
        for k, p in enumerate(powers(BASE, size)):
            value += BYTE_CODES[raw[at + k]] * p
        row[long] = mix(value) | np.uint64(1)
    return out


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``flags`` between consecutive bounds."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return np.diff(total[bounds]).astype(np.float64)


def _member(values: np.ndarray, sorted_set: np.ndarray) -> np.ndarray:
    if len(sorted_set) == 0:
        return np.zeros(len(values), dtype=bool)
    at = np.searchsorted(sorted_set, values)
    return sorted_set[np.minimum(at, len(sorted_set) - 1)] == values


_INSULTS = np.sort(np.array([word_hash(w) for w in INSULTS], dtype=np.uint64))
_SECOND_PERSON = np.sort(np.array([word_hash(w) for w in SECOND_PERSON], dtype=np.uint64))
_UPPER, _LETTER, _MARK, _SYMBOL = (np.zeros(256, dtype=bool) for _ in range(4))
_UPPER[65:91] = True
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_MARK[[ord("!"), ord("?")]] = True
_SYMBOL[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")] = True
_HIDING = np.zeros(256, dtype=bool)
_HIDING[list(b"0123456789$@*#!")] = True


def text_features(column: pa.Array, lexicon: np.ndarray, stems: np.ndarray) -> np.ndarray:
    """One row per text, one column per name in ``FEATURES``."""
    raw, offsets = text_bytes(column)
    words = split_words(column, ALPHANUMERIC)
    n_words = np.maximum(1, np.diff(words.first))
    n_bytes = np.maximum(1, np.diff(offsets))
    learned = _member(words.hashes, lexicon)
    stemmed = np.any([_member(s, stems) for s in _stems(raw, words)], axis=0)
    insult = _member(words.hashes, _INSULTS)
    bad = learned | stemmed | insult
    near = np.zeros(len(bad), dtype=bool)
    person = np.flatnonzero(_member(words.hashes, _SECOND_PERSON))
    for step in range(-NEAR_WORDS, NEAR_WORDS + 1):
        at = person + step
        near[at[(at >= 0) & (at < len(bad))]] = True
    letters = np.maximum(1, _sums(_LETTER[raw], offsets))
    upper = np.concatenate([[0], np.cumsum(_UPPER[raw])])
    shouted = (upper[words.starts + words.lengths] - upper[words.starts] == words.lengths) & (words.lengths > 2)
    hidden = np.zeros(len(raw), dtype=bool)
    hidden[1:-1] = _HIDING[raw[1:-1]] & _LETTER[raw[:-2]] & _LETTER[raw[2:]]
    per_word = lambda flags: _sums(flags, words.first) / n_words
    return np.column_stack(
        [
            per_word(learned),
            per_word(stemmed),
            per_word(insult),
            per_word(bad & near),
            np.minimum(3, _sums(learned, words.first)),
            np.minimum(3, _sums(stemmed, words.first)),
            _sums(_UPPER[raw], offsets) / letters,
            per_word(shouted),
            _sums(_MARK[raw], offsets) / n_words,
            _sums(_SYMBOL[raw], offsets) / n_bytes,
            _sums(hidden, offsets) / n_words,
            _sums(words.lengths, words.first) / n_words,
        ]
    )


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(kind, entry, toxic) for each distinct word and stem of a text."""
    for whole in batches:
        for batch in byte_slices(whole, "text", SLICE_BYTES):
            column = batch.column("text")
            words = split_words(column, ALPHANUMERIC)
            stems = _stems(text_bytes(column)[0], words)
            kinds, entries, toxic = [], [], []
            for row, label in enumerate(batch.column("toxic").to_pylist()):
                part = slice(words.first[row], words.first[row + 1])
                for kind, values in enumerate((words.hashes[part], stems[:, part])):
                    distinct = np.unique(values[values != 0])
                    entries.append(distinct)
                    kinds.append(np.full(len(distinct), kind, dtype=np.int32))
                    toxic.append(np.full(len(distinct), label, dtype=np.int64))
            if entries:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(kinds)), pa.array(np.concatenate(entries).view(np.int64)), pa.array(np.concatenate(toxic))],
                    names=["kind", "entry", "toxic"],
                )


def learn_lexicon(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and of the stems that toxic texts hold far more often."""
    texts = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if not texts.get(1) or not texts.get(0):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    seen = labelled.select("text", F.col("toxic").cast("long")).mapInArrow(_vocabulary, "kind int, entry long, toxic long")
    ratio = ((F.col("bad") + 0.5) / texts[1]) / ((F.col("all") - F.col("bad") + 0.5) / texts[0])
    entries = (
        seen.groupBy("kind", "entry")
        .agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("all"))
        .filter((F.col("bad") >= LEAST_TEXTS) & (ratio >= LEAST_RATIO))
        .collect()
    )
    pick = lambda kind: np.sort(np.array([r["entry"] for r in entries if r["kind"] == kind], dtype=np.int64).view(np.uint64))
    return pick(0), pick(1)


def with_features(docs: DataFrame, lexicon: tuple[np.ndarray, np.ndarray], *others: str) -> DataFrame:
    """The columns ``others``, which may include the text, and the features of ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in byte_slices(whole, "text", SLICE_BYTES):
                columns = text_features(batch.column("text"), *shared.value)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in others), *(pa.array(c) for c in columns.T)], names=[*others, *FEATURES]
                )

    frame = docs.select(*(c for c in others if c != "text"), F.col("text").cast("string"))
    features = [StructField(name, DoubleType()) for name in FEATURES]
    return frame.mapInArrow(compute, StructType([frame.schema[c] for c in others] + features))


class ToxicityModel:
    """Lexicon, boosted trees and the calibration of their scores."""

    def __init__(self, labelled: DataFrame, texts: int = TRAINING_TEXTS):
        """``labelled``: doc_id, text, toxic (0 or 1)."""
        labelled = labelled.filter("toxic in (0, 1)")
        found = labelled.agg(F.count(F.lit(1)), F.avg("toxic")).first()
        self.trees, self.calibration, self.prior = None, None, float(found[1] or 0.0)
        part = F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1_000_000))
        drawn = labelled.withColumn("part", part % 8).filter(part / 1_000_000 < texts / max(1, found[0]))
        self.lexicon = learn_lexicon(drawn.filter("part < 4"))
        rows = materialize(with_features(drawn.filter("part >= 4"), self.lexicon, "toxic", "part"), "toxicity-training")
        rows = rows.withColumn("label", F.col("toxic").cast("double"))
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
        fitting, judging = vectors.transform(rows.filter("part < 7")), vectors.transform(rows.filter("part = 7"))
        if fitting.select("label").distinct().count() < 2:
            return
        self.trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=5, minInstancesPerNode=3).fit(fitting)
        scored = self._raw(judging)
        if scored.select("label").distinct().count() == 2:
            self.calibration = IsotonicRegression(featuresCol="raw").fit(scored)

    def _raw(self, vectors: DataFrame) -> DataFrame:
        return self.trees.transform(vectors).withColumn("raw", vector_to_array("probability")[1]).drop("prediction", "probability", "rawPrediction")

    def score(self, docs: DataFrame, *others: str) -> DataFrame:
        """The columns ``others`` (doc_id by default), score and predicted for every document row."""
        others = others or ("doc_id",)
        if self.trees is None:
            scored = docs.select(*others, F.lit(self.prior).alias("score"))
        else:
            rows = with_features(docs, self.lexicon, *others)
            rows = self._raw(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows))
            score = F.col("raw")
            if self.calibration is not None:
                rows = self.calibration.transform(rows)
                # A trace of the raw score orders texts on one step of the calibration.
                score = 0.999 * F.col("prediction") + 0.001 * F.col("raw")
            scored = rows.select(*others, score.alias("score"))
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    labels = labels.select(F.col("doc_id").cast("long"), "toxic").filter("toxic is not null").dropDuplicates(["doc_id"])
    return docs.select(F.col("doc_id").cast("long"), "text").filter(fold(5) != 0).join(labels.filter(fold(5) != 0), "doc_id")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of the whole documents table; a fifth of the documents is held out of training."""
    read = lambda t: spark.read.parquet(f"{base_dir}/{t}.parquet")
    docs = read("documents")
    scored = ToxicityModel(_labelled(docs, read("labels"))).score(docs)
    return scored.select(F.col("doc_id").cast("long"), (fold(5) == 0).alias("held_out"), "score", "predicted")


def without_toxic_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents not predicted toxic, with their columns."""
    model = ToxicityModel(_labelled(docs, spark.read.parquet(f"{base_dir}/labels.parquet")))
    # Texts travel with their row through the scoring, so none is shuffled.
    row = F.struct(*(c for c in docs.columns if c != "text"))
    clean = model.score(docs.select(row.alias("row"), "text"), "row", "text").filter("predicted = 0")
    return clean.select(*("text" if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
