"""Vector codes against Lloyd's rounds in plain NumPy, and cover trees against full comparison."""

from __future__ import annotations

import hashlib

import numpy as np

from quotewise.llm import cover_tree
from quotewise.llm.vector_codes import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label string, values string"


def plain_codes(rows):
    """vec_id, code, error, label_error, digest of rows (vec_id, embedding, label, ...)."""
    kept = [r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    kept.sort(key=lambda r: r[0])
    points = np.array([[int(np.floor(4096 * float(np.float32(x)))) for x in r[1]] for r in kept]).reshape(len(kept), 8, -1)
    books = points[:16].transpose(1, 0, 2).copy()
    nearest = lambda: np.stack([((points[:, p, None] - books[p]) ** 2).sum(2).argmin(1) for p in range(8)], 1)
    for _ in range(6):
        chosen = nearest()
        for p in range(8):
            for e in set(chosen[:, p]):
                held = points[chosen[:, p] == e, p]
                books[p, e] = held.sum(0) // len(held)
    chosen = nearest()
    errors = sum(((points[:, p] - books[p][chosen[:, p]]) ** 2).sum(1) for p in range(8)).tolist()
    labels = {}
    for row, error in zip(kept, errors):
        labels[row[2]] = labels.get(row[2], 0) + error
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return [(r[0], "".join(f"{e:02x}" for e in c), x, labels[r[2]], digest) for r, c, x in zip(kept, chosen, errors)]


def test_codes_equal_plain_rounds(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=16).round(2).tolist(), "ab"[i % 2], "x") for i in range(300)]
    rows += [(1000 + i, rows[3][1], None, "x") for i in range(200)]  # copies of one vector
    rows += [(2000, None, "a", "x"), (2001, [None] + [0.0] * 15, "a", "x"), (2002, [float("nan")] * 16, "a", "x"), (2003, [float("inf")] * 16, None, "x")]
    found = sorted(map(tuple, vector_codes(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()))
    assert found == plain_codes(rows)


def test_few_vectors_and_none(spark):
    rows = [(5, [0.5] * 8, "a", ""), (6, [-0.5] * 8, "a", "")]
    found = sorted(map(tuple, vector_codes(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert found == plain_codes(rows) and found[0][2] == 0
    assert vector_codes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_vectors_of_several_lengths_are_filled_with_zeros(spark):
    short, filled = [(1, [0.5] * 3, "a", ""), (2, [1.0] * 9, "a", "")], [(1, [0.5] * 3 + [0.0] * 13, "a", ""), (2, [1.0] * 9 + [0.0] * 7, "a", "")]
    codes = [sorted(map(tuple, vector_codes(spark.createDataFrame(rows, SCHEMA)).collect())) for rows in (short, filled)]
    assert codes[0] == codes[1]


def test_cover_tree_assigns_as_full_comparison():
    rng = np.random.default_rng(8)
    clusters = rng.integers(-4000, 4000, (12, 8))
    points = (clusters[rng.integers(0, 12, 2000)] + rng.integers(-30, 30, (2000, 8))).astype(np.float64)
    points[:500] = points[0]
    tree = cover_tree.build(points)
    for start, stop, radius in zip(tree.start, tree.stop, tree.radius):
        assert np.sqrt(((tree.points[start:stop] - tree.points[start]) ** 2).sum(1)).max() <= radius
    centres = np.vstack([clusters, clusters[:1]]).astype(np.float64)  # the last repeats the first
    whole, places, nearest = cover_tree.assign(tree, centres)
    found = np.full(len(points), -1)
    for start, stop, centre in whole:
        found[start:stop] = centre
    found[places] = nearest
    assert (found == cover_tree.squared_distances(tree.points, centres).argmin(axis=1)).all()
    assert len(places) < 800  # most points went with their subtree
