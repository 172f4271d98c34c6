"""The prefix trie against a dictionary of all beginnings, on small made-up conversations."""

from __future__ import annotations

import hashlib
import random

import pytest

from quotewise.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(rows, ids=()):
    conversations = {c: [] for c in ids}
    for c, turn, role, text, _ in rows:
        if c is not None:
            conversations.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = {}, {}
    for c, turns in conversations.items():
        path = tuple(t[2:] for t in sorted(turns))
        ends.setdefault(path, []).append(c)
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    inside = lambda top: [p for p in members if p[: len(top)] == top]
    childless = {p for p in members if not any(q[:-1] == p for q in members if q)}
    bytes_saved = lambda p: (len(members[p]) - 1) * (len(p[-1][1].encode()) if p else 0)
    return sorted(
        (
            min(members[p]), len(p), min(members[p[:-1]]) if p else None, len(members[p]), sum(1 for q in members if q and q[:-1] == p),
            sum(q in childless for q in inside(p)), sum(map(bytes_saved, inside(p))),
            hashlib.sha256(",".join(map(str, sorted(ends.get(p, [])))).encode()).hexdigest(),
        )
        for p in members
    )


def found(frame, ids=None):
    return sorted((tuple(r) for r in trie.prefix_trie(frame, ids).collect()), key=lambda r: (r[0], r[1]))


# Made-up chat turns.
def conversations():
    rng = random.Random(6)
    rows = []
    for c in range(60):
        for turn in range(rng.randint(1, 6)):
            rows.append((c, turn, rng.choice(["user", None]), rng.choice(["hé", "yes", None, ""]), "x"))
    rows += [(100 + c, turn, "user", f"step {turn}", "x") for c in range(3) for turn in range(23 + c)]  # one long chain
    rows += [(200, None, "user", "first", "x"), (200, 1, "user", "then", "x"), (200, 1, "user", "then", "x"), (None, 1, "user", "lost", "x")]
    return rows


@pytest.mark.parametrize("turns, ids", [(trie.TURNS_PER_PART, trie.IDS_PER_PART), (4, 7)])
def test_trie_equals_plain_python(spark, monkeypatch, turns, ids):
    monkeypatch.setattr(trie, "TURNS_PER_PART", turns)
    monkeypatch.setattr(trie, "IDS_PER_PART", ids)
    rows = conversations()
    silent = spark.createDataFrame([(500,), (501,), (0,)], "conv_id long")
    assert found(spark.createDataFrame(rows, SCHEMA), silent) == plain_trie(rows, [500, 501, 0])


def test_no_conversations(spark):
    assert trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
