"""Corpus operators against plain-Python versions on small odd tables."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
from rows import documents, odd_rows, prose

from quotewise.llm import decontamination, language, licenses, lines, mixing, near_duplicates, order_minhash, token_counts, toxicity

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def low(text):
    return (text or "").encode().lower().decode()


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, odd_rows()).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.filter("doc_id < 0")


def test_bitmap_bound_never_loses_a_shared_shingle(spark):
    rng = np.random.default_rng(5)
    rows, real = [], {}
    for k, (n, m, shared) in enumerate([(1, 1, 1), (1, 1, 0), (200, 180, 150), (400, 30, 30), (9000, 8000, 7500)]):
        pool = rng.integers(0, 2**63, n + m - shared, dtype=np.uint64)
        sides = pool[:n], pool[n - shared :]
        bits = [near_duplicates._bitmap(x).tolist() for x in sides]
        hidden = [len(x) - sum(int(b & (2**64 - 1)).bit_count() for b in held) for x, held in zip(sides, bits)]
        rows.append((k, bits[0], hidden[0], bits[1], hidden[1]))
        real[k] = (shared, min(n, m))
    df = spark.createDataFrame(rows, "k int, bitmap array<bigint>, hidden long, other_bitmap array<bigint>, other_hidden long")
    for row in df.select("k", near_duplicates._most_shared("", "other_").alias("most")).collect():
        assert real[row.k][0] <= row.most <= real[row.k][1]


def test_near_duplicates_equal_brute_force(spark):
    base = prose(9, 120).split()
    rows = odd_rows() + [(100 + k, " ".join(base[: 3 * k] + ["edit"] + base[3 * k + 1 :]), "a") for k in range(12)]
    rows += [(200, rows[5][1], "z"), (200, rows[5][1], "z")]
    sets = {}
    for i, text, _ in rows:
        w = [x for x in re.split(r"[\x20\x09-\x0D]+", low(text)) if x]
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicates(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), group[r.doc_id], group[r.doc_id] == r.doc_id)


def test_a_pair_at_the_threshold_survives_the_signature_test():
    least = near_duplicates.least_matches()
    assert least == sorted(least)
    assert 0.5 * near_duplicates.SKETCH < least[-1] < 0.7 * near_duplicates.SKETCH


def test_benchmark_words_equal_brute_force(spark, docs, monkeypatch):
    passage = prose(3, 150).split()
    items = [(1, " ".join(passage[20:45])), (2, " ".join(passage[40:52])), (2, " ".join(passage[40:52])), (3, "TWO, words!"), (4, None), (5, "")]
    windows = {}
    for i, text in items:
        w = WORD.findall(low(text))
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(i)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for limit in (4_000_000, 700):  # one automaton, and several
        monkeypatch.setattr(decontamination, "AUTOMATON_CHARS", limit)
        found = {r.doc_id: r for r in decontamination.contamination(docs, benchmark).collect()}
        for i, text, _ in odd_rows():
            w, hit, held = WORD.findall(low(text)), set(), set()
            for n in {len(x) for x in windows}:
                for k in range(len(w) - n + 1):
                    if ids := windows.get(tuple(w[k : k + n])):
                        hit.update(range(k, k + n))
                        held |= ids
            r = found[i]
            assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(w), len(hit), len(held), bool(hit))


def test_spans_point_into_the_original_text(spark):
    text = "É, say: Two -- WORDS; end"
    found = decontamination.benchmark_passages(
        documents(spark, [(1, text, "a")]), spark.createDataFrame([(1, "two words")], "item_id long, text string")
    ).first()
    span = found.spans[0]
    assert text.encode()[span.first_byte : span.end_byte].decode() == "Two -- WORDS"


def test_token_counts_equal_whole_encoding(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [None, "", " ", "a  b ", "<s> x </s>", "▁a ▁ b", "x" * 40_000, prose(5, 9000), (" a" * 9000) + "  ", "é 漢字 \x00\n end"]
    found = token_counts.token_counts(documents(spark, [(i, t, "a") for i, t in enumerate(texts)]), path).collect()
    assert {r.doc_id: r.n_tokens for r in found} == {i: len(model.encode(t or "")) for i, t in enumerate(texts)}
    assert all(r.n_bytes == len((texts[r.doc_id] or "").encode()) and r.over_limit == (r.n_tokens > 4096) for r in found)


def test_license_templates_need_all_mandatory_wording(spark):
    texts = {
        1: "Licensed under the Apache License, Version 2.0.",
        2: "Licensed under the Apache License, 2.0",
        3: "Licensed under an Apache License, Version 2.0",
        4: "ALL rights reserved. cc by; all rights reserved",
        5: "Licensed under CC BY-NC 4.0.",
        6: None,
    }
    found = {r.doc_id: r for r in licenses.license_statements(documents(spark, [(i, t, "a") for i, t in texts.items()])).collect()}
    assert [found[i].labels for i in range(1, 7)] == ["apache-2.0", "apache-2.0", "", "cc-by,reserved", "cc-by,cc-by-nc-4.0", ""]
    assert (found[4].n_base, found[4].first_word, found[4].last_word) == (3, 0, 5)
    assert (found[6].n_words, found[6].first_word, found[6].score) == (0, None, 0.0)


def test_license_statements_need_no_fixed_opening(spark):
    header = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public"
        " License as published by\n * the Free Software Foundation, either version {} of the License, or any later version."
    )
    texts = {
        "Licensed under the MIT License": "mit",
        "SPDX-License-Identifier: MIT": "mit",
        header.format(2): "gpl,gpl-2.0",
        header.format(3): "gpl,gpl-3.0",
        "You may use this file under the Apache License, Version 2.0": "apache-2.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "cc-by-sa-4.0",
        "Shared as CC BY 4.0": "cc-by,cc-by-4.0",
        "Er kommt mit der Bahn": "",
    }
    found = licenses.license_statements(documents(spark, [(i, t, "a") for i, t in enumerate(texts)])).collect()
    assert {r.doc_id: r.labels for r in found} == dict(enumerate(texts.values()))


def test_license_texts_are_checked_to_their_end(spark):
    mit = (
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"),'
        " to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,"
        " and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so{} "
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,'
        " FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER"
        " LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS"
        " IN THE SOFTWARE."
    )
    notice = (
        ", subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial"
        " portions of the Software."
    )
    plain = lambda t: re.sub(r"[\[\]]", "", re.sub(r"\{\d+\}", "the holder", t))
    bsd2, bsd3 = (plain(licenses.BSD_TEXT.format(endorsement=e)) for e in ("", licenses.BSD_ENDORSEMENT))
    isc = plain(licenses.ISC_TEXT)
    texts = {
        mit.format(notice): "mit-text",
        mit.format("."): "",
        mit.format(notice + " The Software shall be used for Good, not Evil."): "",
        bsd2: "bsd-2-text",
        bsd3: "bsd-3-text",
        bsd3.replace("prior written", "verbal"): "",
        isc: "isc-text",
        isc.replace("disclaims all", "gives all"): "",
    }
    found = licenses.license_statements(documents(spark, [(i, t, "a") for i, t in enumerate(texts)])).collect()
    assert {r.doc_id: r.labels for r in found} == dict(enumerate(texts.values()))


def test_license_automaton_replaces_up_to_n_words():
    automaton = licenses.TokenAutomaton("granted {2} to all [of] you")
    h = lambda t: [licenses.word_hash(w) for w in t.split()]
    assert automaton.accepts_within(h("x granted to all you"))
    assert automaton.accepts_within(h("granted by us to all of you"))
    assert not automaton.accepts_within(h("granted by us both to all of you"))


def test_mix_meets_targets_and_repeats_at_most_three_times(spark, docs):
    found = mixing.mixture(docs).collect()
    sources = {i: s for i, _, s in odd_rows()}
    size, taken, target = Counter(), Counter(), {}
    for r in found:
        assert 0 <= r.taken <= 3 * r.size
        size[sources[r.doc_id]] += r.size
        taken[sources[r.doc_id]] += r.taken
        target[sources[r.doc_id]] = r.target
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    for s in size:
        assert abs(taken[s] - target[s]) <= 1 and target[s] <= 3 * size[s] + 1e-6
    assert sorted(found) == sorted(mixing.mixture(docs).collect())


def test_boilerplate_lines_stay_once(spark):
    common, rare = "Subscribe to our letter", "Seen on four sites only"
    rows = [(i, f"{prose(i, 8)}\n{common.upper() if i % 2 else common}\n{rare if i < 4 else 'ok'}", f"s{i}") for i in range(7)]
    rows += [(20, None, "s1"), (21, "", None)]
    found = {r.doc_id: r for r in lines.without_boilerplate(documents(spark, rows)).collect()}
    assert [found[i].n_removed for i in range(7)] == [0, 1, 1, 1, 1, 1, 1]
    assert common in found[0].text and rare in found[3].text and found[20].text is None and found[21].text == ""


def test_boilerplate_lines_match_whatever_their_white_space(spark):
    forms = ["Sign up for news", "Sign up for news\r", "Sign\tup for news", " Sign  up for\u00a0news ", "sign up \t for news"]
    rows = [(i, f"{prose(i, 8)}\n{form}", f"s{i}") for i, form in enumerate(forms)]
    found = {r.doc_id: r for r in lines.without_boilerplate(documents(spark, rows)).collect()}
    assert [found[i].n_removed for i in range(5)] == [0, 1, 1, 1, 1]


def test_short_boilerplate_lines_go_with_their_neighbours(spark):
    footer, sentence = "Read all our news\n\nShare\nPrint", "请订阅我们的新闻通讯。"
    rows = [(i, f"{prose(i, 8)}\nThanks.\n{prose(50 + i, 8)}\n{footer}\n{prose(90 + i, 8)}\n{sentence}", f"s{i}") for i in range(6)]
    rows += [(10, "Share", "s1"), (11, f"{prose(11, 8)}\nShare\n{prose(12, 8)}", "s2")]
    found = {r.doc_id: r for r in lines.without_boilerplate(documents(spark, rows)).collect()}
    assert found[0].text == rows[0][1] and found[10].text == "Share" and found[11].text == rows[7][1]
    for i in range(1, 6):
        assert found[i].text == f"{prose(i, 8)}\nThanks.\n{prose(50 + i, 8)}\n\n{prose(90 + i, 8)}"
        assert (found[i].n_lines, found[i].n_removed) == (9, 4)


def test_fingerprints_follow_edits(spark, docs):
    text = prose(30, 400).split()
    rows = [(1, " ".join(text), "a"), (2, " ".join(text), "a"), (3, " ".join(text[:300] + prose(31, 100).split()), "a"), (4, prose(32, 400), "a"), (5, None, "a"), (6, " ", "a"), (7, "re " * 500, "a")]
    marked = order_minhash.with_fingerprint(documents(spark, rows), "text", "f")
    first = marked.filter("doc_id = 1").select(marked.f.alias("g"))
    near = {r.doc_id: r.n for r in marked.crossJoin(first).select("doc_id", order_minhash.likeness("f", "g").alias("n")).collect()}
    assert near[2] == 1.0 and 0.55 < near[3] < 0.95 and near[4] < 0.3 and near[5] == near[6] == 0.0


def test_languages_on_held_out_texts(spark):
    alphabets = {"aa": "ka lo mi ran".split(), "bb": "øst våg fjær ik".split(), "cc": "дом мир лес она".split()}
    import random

    rng = random.Random(3)
    rows = [(k, " ".join("".join(rng.choices(parts, k=2)) for _ in range(20)), lang) for k, (lang, parts) in enumerate(list(alphabets.items()) * 40)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(frame.filter("doc_id < 90"))
    found = language.identify(frame.union(spark.createDataFrame([(900, None, None), (901, "12 ?!", None)], frame.schema)), model).collect()
    assert all(r.lang_pred == rows[r.doc_id][2] for r in found if 90 <= r.doc_id < 900)
    assert all((r.lang_pred, r.score) == ("und", 0.0) for r in found if r.doc_id >= 900)


def test_toxicity_separates_held_out_texts(spark):
    # Invented insults mark the made-up toxic texts.
    rows = [(k, prose(k, 40) + (" you zorgul zorgulix" if k % 4 == 0 else " end"), int(k % 4 == 0)) for k in range(240)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.ToxicityModel(frame.filter("doc_id < 180"))
    found = model.score(frame.select("doc_id", "text").union(spark.createDataFrame([(999, None)], "doc_id long, text string"))).collect()
    assert all(r.predicted == int(r.doc_id % 4 == 0) for r in found if 180 <= r.doc_id < 999)
    assert all(0 <= r.score <= 1 for r in found)
    unlabelled = toxicity.ToxicityModel(frame.filter("doc_id < 0")).score(frame)
    assert {r.score for r in unlabelled.collect()} == {0.0}


def test_empty_tables(spark, empty):
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert mixing.mixture(empty).count() == 0
    assert lines.without_boilerplate(empty).count() == 0
    assert licenses.license_statements(empty).count() == 0
    assert language.identify(empty, language.train(empty)).count() == 0
    assert decontamination.contamination(empty, spark.createDataFrame([], "item_id long, text string")).count() == 0
