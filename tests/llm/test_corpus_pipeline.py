"""The corpus pipeline and its stages on a small made-up corpus."""

from __future__ import annotations

import re
from collections import Counter

import corpus_pipeline
import pytest
from rows import documents, prose

from quotewise.llm import decontamination, lines, mixing, near_duplicates, toxicity

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars", "sketch"]
FOOTER = "Subscribe to our weekly letter"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Folder of documents, labels and benchmark. Invented insults mark the made-up toxic texts."""
    rows = [(k, prose(k, 60) + (" you zorgul zorgulix" if k % 4 == 0 else " end") + f"\n{FOOTER}", f"s{k % 7}") for k in range(240)]
    passage = prose(900, 40)
    rows += [(300, prose(2, 59) + " changed end", "s1"), (301, f"{prose(901, 20)} {passage} {prose(902, 20)}", "s2"), (302, None, "s3"), (None, prose(904, 50), None)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    labels = [(k, 1, int(k % 4 == 0)) for k in range(240)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_pipeline_keeps_clean_documents_once(spark, corpus):
    out = corpus_pipeline.run(spark, corpus)
    assert out.columns[:6] == COLUMNS
    found = {r.doc_id: r for r in out.collect()}
    assert not {k for k in range(0, 240, 4)} & set(found)  # toxic
    assert not {300, 301} & set(found)  # a near copy of 2, and a benchmark passage
    assert {k for k in range(240) if k % 4} | {None} >= set(found)
    assert sum(FOOTER in r.text for r in found.values()) <= 1
    assert all(r.text.startswith(prose(k, 60)) for k, r in found.items() if k is not None)


def test_stages_keep_all_columns_and_rows_without_an_id(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").withColumnRenamed("sketch", "n_removed")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, corpus)
        assert out.columns == docs.columns, name
        kept = {r.doc_id: r.n_removed for r in out.collect()}
        assert kept[None] == "x" and {1, 2, 3} <= set(kept), name
        assert stage(spark, docs.filter("doc_id < 0"), corpus).count() == 0


def test_benchmark_passages_go_without_an_id_too(spark, corpus):
    rows = [(None, f"{prose(905, 9)} {prose(900, 40)}", "a"), (None, prose(906, 50), "a"), (7, None, "a")]
    docs = documents(spark, rows).withColumnRenamed("sketch", "text_id")
    left = decontamination.without_benchmark_passages(spark, docs, corpus)
    assert sorted(str(r.text) for r in left.collect()) == sorted(map(str, (rows[1][1], None))) and left.columns == docs.columns


def test_no_text_is_shuffled_to_drop_toxic_documents(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    plan = toxicity.without_toxic_documents(spark, docs, corpus)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan


def test_line_stage_reads_finished_texts(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    plan = lines.shortened_documents(spark, docs, corpus)._jdf.queryExecution().executedPlan().toString()
    assert "regexp_replace" not in plan


def test_mix_order_follows_the_schedule(spark):
    rows = [(k, prose(k, 300), "abc"[k % 3]) for k in range(600)]
    found = sorted((r for r in mixing.mixture(documents(spark, rows)).collect() if r.taken), key=lambda r: r.first_slot)
    targets = {"abc"[r.doc_id % 3]: r.target for r in found}
    total = 600 * 300
    assert {s: round(6 * t / total, 6) for s, t in targets.items()} == {"a": 1.0, "b": 2.0, "c": 3.0}
    slots = mixing.schedule(mixing.source_targets(mixing._sized(documents(spark, rows)))).collect()
    for start in range(0, 160, 20):  # every stretch of 20 slots is mixed as a whole is
        held = Counter(r.number for r in slots if start <= r.slot < start + 20)
        assert all(abs(held[n] - 20 * n / 6) <= 2 for n in (1, 2, 3))
    first = Counter("abc"[r.doc_id % 3] for r in found if r.first_slot < 60)
    assert min(first.values()) > 10


def test_mix_keeps_own_columns_and_rows_without_an_id(spark):
    rows = [(None, prose(1, 30), "a"), (None, prose(2, 30), "a"), (1, prose(3, 30), "b"), (1, prose(3, 30), "b")]
    docs = documents(spark, rows).withColumnRenamed("sketch", "size")
    found = mixing.in_mix(spark, docs, "").collect()
    assert sorted(re.sub("None", "", str(r.doc_id)) for r in found) == ["", "", "1", "1"]
    assert {r.size for r in found} == {"x"}


def test_copies_and_texts_without_words_are_spread(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET_SHARE", 3)
    base = prose(7, 80).split()
    rows = [(k, " ".join(base[:k] + ["edit"] + base[k:]), "a") for k in range(30)] + [(50 + k, " ", "a") for k in range(40)] + [(100 + k, prose(8, 30), "a") for k in range(40)]
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(documents(spark, rows)).collect()}
    assert {found[k] for k in range(30)} == {0} and {found[100 + k] for k in range(40)} == {100}
    assert all(found[50 + k] == 50 + k for k in range(40))
