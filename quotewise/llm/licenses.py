"""License statements in texts, matched against template markup.

A template is wording with two kinds of markup: ``[...]`` is optional wording
and ``{n}`` stands for up to n words that the author may replace. Templates
compile to automata over word hashes. A text carries a template's label when
some run of its words follows the automaton to the end, that is, when all
mandatory wording is there, in order and unchanged. Plain phrases are found
beside the templates.

Defined cases: a missing text has no words, no places and no labels; places
are counted with overlaps; case matters only outside A-Z.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.llm.words import ALPHANUMERIC, byte_slices, split_words, word_hash

PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

# Whole license texts, so that a changed or added clause is refused anywhere.
MIT_TEXT = """
    permission is hereby granted free of charge to any person obtaining a copy of this software and associated
    documentation files {6} to deal in {2} software without restriction including without limitation the rights
    to use copy modify merge publish distribute sublicense and or sell copies of {2} software and to permit persons
    to whom {2} software is furnished to do so subject to the following conditions
    the above copyright notice and this permission notice [including the next paragraph] shall be included in all
    copies or substantial portions of {2} software
    {2} software is provided as is without warranty of any kind express or implied including but not limited to the
    warranties of merchantability fitness for a particular purpose and noninfringement
    in no event shall {8} be liable for any claim damages or other liability whether in an action of contract tort
    or otherwise arising from out of or in connection with {2} software or the use or other dealings in {2} software
"""
ISC_TEXT = """
    permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby
    granted provided that the above copyright notice and this permission notice appear in all copies
    the software is provided as is and {8} disclaims all warranties with regard to this software including all
    implied warranties of merchantability and fitness in no event shall {8} be liable for any special direct indirect
    or consequential damages or any damages whatsoever resulting from loss of use data or profits whether in an
    action of contract negligence or other tortious action arising out of or in connection with the use or
    performance of this software
"""
BSD_TEXT = """
    redistribution and use in source and binary forms with or without modification are permitted provided that the
    following conditions are met
    [1] [a] redistributions of source code must retain the [above] copyright notice this list of conditions and the
    following disclaimer
    [2] [b] redistributions in binary form must reproduce the above copyright notice this list of conditions and the
    following disclaimer in the documentation and or other materials provided with the distribution
    {endorsement}
    this software is provided by {{10}} as is and any express or implied warranties including but not limited to the
    implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall {{10}}
    be liable for any direct indirect incidental special exemplary or consequential damages including but not limited
    to procurement of substitute goods or services loss of use data or profits or business interruption however
    caused and on any theory of liability whether in contract strict liability or tort including negligence or
    otherwise arising in any way out of the use of this software even if advised of the possibility of such damage
"""
BSD_ENDORSEMENT = """
    [3] [c] neither the name of {10} nor the names of [its] [contributors] {6} may be used to endorse or promote
    products derived from this software without specific prior written permission
"""

#: label: pairs of a word every match must hold and a template; any of them gives the label.
#: Statements need the license's name and version only, whatever words lead to them.
TEMPLATES = {
    "apache-2.0": [
        ("apache", "the apache [software] license [version] 2.0"),
        ("apache", "the apache [software] license v2.0"),
        ("apache", "apache license version 2.0 january 2004"),
        ("apache", "apache 2.0 license"),
        ("apache", "license [identifier] apache 2.0"),
        ("apache", "licensed under [the] apache 2.0"),
    ],
    **{
        f"cc-{short.replace(' ', '-')}-4.0": [
            ("cc", f"cc {short} 4.0"),
            ("creative", f"creative commons {name} [{short}] 4.0"),
            ("creativecommons", f"creativecommons org licenses {short} 4.0"),
        ]
        for short, name in {
            "by": "attribution",
            "by nc": "attribution noncommercial",
            "by sa": "attribution sharealike",
        }.items()
    },
    **{
        f"gpl-{n}.0": [
            ("gnu", f"gnu general public license [gpl] [as published by the free software foundation] [either] version {n}"),
            ("gnu", f"gnu general public license v{n}"),
            ("gpl", f"gpl [version] {n}"),
            ("gpl", f"gpl v{n}"),
            (f"gplv{n}", f"gplv{n}"),
        ]
        for n in (2, 3)
    },
    "mit": [
        ("mit", "mit license"),
        ("mit", "license [identifier] mit"),
        ("mit", "licensed under [the] [terms of the] mit"),
        ("mit", "released under [the] [terms of the] mit"),
    ],
    "mit-text": [("sublicense", MIT_TEXT), ("sublicense", MIT_TEXT.replace("noninfringement", "non infringement"))],
    "isc-text": [("fee", ISC_TEXT)],
    "bsd-2-text": [("redistribution", BSD_TEXT.format(endorsement=""))],
    "bsd-3-text": [("redistribution", BSD_TEXT.format(endorsement=BSD_ENDORSEMENT))],
}


class TokenAutomaton:
    """States with word moves, free moves and moves on any word; the last state accepts.

    ``needed`` holds the words that no match can do without.
    """

    def __init__(self, template: str):
        self.words: list[dict[int, int]] = [{}]
        self.free: list[set[int]] = [set()]
        self.any: list[set[int]] = [set()]
        self.needed: set[int] = set()
        opened: list[int] = []
        for part in re.findall(r"\[|\]|\{\d+\}|[^\s\[\]{}.]+", template.lower()):
            here = len(self.words) - 1
            if part == "[":
                opened.append(here)
            elif part == "]":
                self.free[opened.pop()].add(self._state())
                self.free[here].add(len(self.words) - 1)
            elif part[0] == "{":
                steps = [here] + [self._state() for _ in range(int(part[1:-1]))]
                for a, b in zip(steps, steps[1:]):
                    self.any[a].add(b)
                    self.free[a].add(steps[-1])
            else:
                self.words[here][word_hash(part)] = self._state()
                if not opened:
                    self.needed.add(word_hash(part))

    def _state(self) -> int:
        self.words.append({})
        self.free.append(set())
        self.any.append(set())
        return len(self.words) - 1

    def _closed(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for s in self.free[todo.pop()] - states:
                states.add(s)
                todo.append(s)
        return states

    def accepts_within(self, hashes: list[int]) -> bool:
        """Whether some run of the words follows the template to its end."""
        start, states = self._closed({0}), set()
        for h in hashes:
            states = states | start
            moved = {self.words[s][h] for s in states if h in self.words[s]}
            for s in states:
                moved |= self.any[s]
            states = self._closed(moved)
            if len(self.words) - 1 in states:
                return True
        return False


def _compiled() -> tuple[dict, dict, np.ndarray]:
    phrases = {label: [np.uint64(word_hash(w)) for w in p.split()] for label, p in PHRASES.items()}
    templates = {label: [TokenAutomaton(t) for _, t in forms] for label, forms in TEMPLATES.items()}
    keys = {word_hash(key) for forms in TEMPLATES.values() for key, _ in forms}
    return phrases, templates, np.array(sorted(keys), dtype=np.uint64)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    phrases, templates, keys = _compiled()
    for whole in batches:
        for batch in byte_slices(whole, "text"):
            words = split_words(batch.column("text"), ALPHANUMERIC)
            h, first = words.hashes, words.first
            n = batch.num_rows
            places: list[list[int]] = [[] for _ in range(n)]
            base: list[set[str]] = [set() for _ in range(n)]
            matched: list[set[str]] = [set() for _ in range(n)]
            for label, phrase in phrases.items():
                at = np.flatnonzero(h == phrase[0])
                for k, word in enumerate(phrase[1:], 1):
                    at = at[at + k < len(h)]
                    at = at[h[at + k] == word]
                rows = np.searchsorted(first, at, side="right") - 1
                inside = at + len(phrase) <= first[rows + 1]
                for row, place in zip(rows[inside].tolist(), at[inside].tolist()):
                    places[row].append(place - int(first[row]))
                    base[row].add(label)
            rows = np.searchsorted(first, np.flatnonzero(np.isin(h, keys)), side="right") - 1
            for row in np.unique(rows).tolist():
                text = h[first[row] : first[row + 1]].tolist()
                held = set(text)
                matched[row] = {
                    label for label, forms in templates.items() if any(t.needed <= held and t.accepts_within(text) for t in forms)
                }
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(first), pa.int64()),
                    pa.array([len(p) for p in places], pa.int64()),
                    pa.array([min(p, default=None) for p in places], pa.int64()),
                    pa.array([max(p, default=None) for p in places], pa.int64()),
                    pa.array([",".join(sorted(b)) for b in base], pa.string()),
                    pa.array([",".join(sorted(b | m)) for b, m in zip(base, matched)], pa.string()),
                    pa.array([1.0 if m else 0.5 if b else 0.0 for b, m in zip(base, matched)], pa.float64()),
                ],
                names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
            )


def license_statements(docs: DataFrame) -> DataFrame:
    """Per document row: phrase places, labels, and a score: 1 for a template, 0.5 for phrases only, else 0."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _scan,
        "doc_id long, n_words long, n_base long, first_word long, last_word long,"
        " base_labels string, labels string, score double",
    )


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License statements of the whole documents table."""
    return license_statements(spark.read.parquet(f"{base_dir}/documents.parquet"))
