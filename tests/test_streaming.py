"""Streaming monitors agree with batch computations and resume from checkpoints."""

from __future__ import annotations

import datetime as dt
import os
import shutil

from builders import raw

from quotewise.session import fresh_dir
from quotewise.streaming import raw_monitors


def _land(spark, folder, rows, name):
    """Drop one Parquet file named ``name`` into the watched folder, as the feed does."""
    staging = fresh_dir(spark, "test-stream-staging")
    raw(spark, rows).coalesce(1).write.parquet(staging)
    part = next(f for f in os.listdir(staging) if f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    shutil.copyfile(os.path.join(staging, part), os.path.join(folder, name))


def test_dedupe_resumes_and_later_smaller_seq_wins(spark):
    source = fresh_dir(spark, "test-stream-src")
    state = fresh_dir(spark, "test-stream-state")
    _land(spark, source, [dict(seq=10, ticker="A", date="2024-01-02", adj_close=1.0), dict(seq=11, ticker="B", date="2024-01-02", adj_close=2.0)], "raw_quotes_1.parquet")
    first = raw_monitors.monitor(spark, "raw_dedupe", source, state)
    assert {r["ticker"]: r["ingest_seq"] for r in first.collect()} == {"A": 10, "B": 11}
    _land(
        spark,
        source,
        [
            dict(seq=3, ticker="A", date="2024-01-02", adj_close=5.0),
            dict(seq=12, ticker="B", date="2024-01-02", adj_close=9.0),
            dict(seq=4, ticker="C", date="2024-01-02", adj_close=None, price=float("nan")),
        ],
        "raw_quotes_2.parquet",
    )
    second = raw_monitors.monitor(spark, "raw_dedupe", source, state)
    got = {r["ticker"]: (r["ingest_seq"], r["adj_close"]) for r in second.collect()}
    assert got == {"A": (3, 5.0), "B": (11, 2.0)}


def test_quality_counts_match_batch(spark):
    source = fresh_dir(spark, "test-stream-src")
    state = fresh_dir(spark, "test-stream-state")
    rows = [
        dict(seq=1, ticker="A", date="2024-01-06", adj_close=1.0, volume=0.0),
        dict(seq=2, ticker="A", date="2024-01-06", adj_close=1.0),
        dict(seq=3, ticker="B", date="2024-01-08", adj_close=None, price=None),
        dict(seq=4, ticker="B", date="2024-01-09", adj_close=float("nan"), snapshot=dt.date(2026, 3, 2)),
    ]
    _land(spark, source, rows, "raw_quotes_1.parquet")
    got = {r["snapshot_date"]: r.asDict() for r in raw_monitors.monitor(spark, "quality_counts", source, state).collect()}
    newest = got[dt.date(2026, 7, 1)]
    assert (newest["rows"], newest["empty_bars"], newest["missing_adj_close"], newest["zero_volume"], newest["weekend_rows"], newest["duplicate_rows"]) == (3, 1, 1, 1, 2, 1)


def test_latest_bar_and_coverage(spark):
    source = fresh_dir(spark, "test-stream-src")
    state = fresh_dir(spark, "test-stream-state")
    rows = [
        dict(seq=5, ticker="A", date="2024-01-03", adj_close=1.0),
        dict(seq=4, ticker="A", date="2024-01-03", adj_close=2.0),
        dict(seq=1, ticker="A", date="2024-01-02", adj_close=3.0),
        dict(seq=9, ticker="A", date="2024-01-04", adj_close=None, price=None),
    ]
    _land(spark, source, rows, "raw_quotes_1.parquet")
    bar = raw_monitors.monitor(spark, "latest_bar", source, state).first()
    assert (bar["quote_date"], bar["ingest_seq"]) == (dt.date(2024, 1, 3), 4)
    cov = raw_monitors.monitor(spark, "ticker_coverage", source, state).first()
    assert (cov["rows"], cov["first_date"], cov["last_date"]) == (3, dt.date(2024, 1, 2), dt.date(2024, 1, 3))
