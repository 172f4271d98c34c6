"""clean_panel on random dirty snapshots against a plain-Python implementation."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quotewise.operators import cleaning
from quotewise.sources.tables import RAW_QUOTES

PRICES = ("open_price", "high_price", "low_price", "close_price", "adj_close")

price = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, 1.5, 2.0, 10.0, 12.25, 99.5]))
row = st.tuples(
    st.sampled_from(["A", "B", "A "]),
    st.integers(min_value=0, max_value=9),
    price,
    price,
    price,
    price,
    price,
    st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, 3.7, 100.0])),
)


def missing(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def brute_force(rows):
    """The cleaning rules, written as plain loops."""
    first = {}
    for seq, (ticker, day, *vals) in enumerate(rows):
        bar = [None if missing(v) else v for v in vals]
        if all(v is None for v in bar[:5]):
            continue
        key = (ticker, day)
        if key not in first:
            first[key] = bar
    out = []
    for ticker in sorted({t for t, _ in first}):
        last = [None] * 5
        prev = None
        for day in sorted(d for t, d in first if t == ticker):
            bar = first[(ticker, day)]
            last = [b if b is not None else l for b, l in zip(bar[:5], last)]
            if last[4] is None:
                continue
            p = last[4]
            ret = math.log(p / prev) if prev is not None and p > 0 and prev > 0 else None
            volume = int(bar[5]) if bar[5] is not None else 0
            out.append((day, ticker, *last, volume, ret))
            prev = p
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25))
def test_clean_panel_matches_brute_force(spark, rows):
    start = dt.date(2024, 1, 1)
    raw = spark.createDataFrame(
        [
            (start + dt.timedelta(days=day), ticker, *vals, seq, dt.date(2026, 7, 1), 1)
            for seq, (ticker, day, *vals) in enumerate(rows)
        ],
        RAW_QUOTES,
    )
    got = sorted(
        (r["date"], r["ticker"], r["open"], r["high"], r["low"], r["close"], r["adj_close"], r["volume"], r["daily_return"])
        for r in cleaning.clean_panel(raw).collect()
    )
    want = sorted(
        (start + dt.timedelta(days=day), ticker, *rest)
        for day, ticker, *rest in brute_force(rows)
    )
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:8] == w[:8]
        assert (g[8] is None and w[8] is None) or math.isclose(g[8], w[8], rel_tol=1e-12)
