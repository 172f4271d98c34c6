"""The cleaning chain on a hand-built snapshot with every dirty case."""

from __future__ import annotations

import math

import pytest
from builders import d, raw

from quotewise.operators import calendars, cleaning, features, quality, risk

# ingest_seq, ticker, date, adj_close, volume; other prices present on every row.
EDGE_ROWS = [
    dict(seq=1, ticker="A", date="2024-01-02", adj_close=None, price=99.0, volume=5.0),
    dict(seq=2, ticker="A", date="2024-01-03", adj_close=100.0, volume=10.0),
    dict(seq=3, ticker="A", date="2024-01-04", adj_close=110.0, volume=None),
    dict(seq=4, ticker="A", date="2024-01-04", adj_close=999.0, volume=7.0),
    dict(seq=5, ticker="A", date="2024-01-05", adj_close=None, price=111.0, volume=8.0),
    dict(seq=6, ticker="A", date="2024-01-10", adj_close=121.0, volume=9.0),
    dict(seq=7, ticker="A", date="2024-01-09", adj_close=88.0, volume=0.0),
    dict(seq=8, ticker="B", date="2024-01-02", adj_close=None, price=49.0, volume=1.0),
    dict(seq=9, ticker="B", date="2024-01-03", adj_close=50.0, volume=1.0),
]


@pytest.fixture()
def snapshot(spark):
    return raw(spark, EDGE_ROWS)


def rows_by_key(df):
    return {(r["ticker"], r["date"].isoformat()): r for r in df.collect()}


def test_clean_panel_fills_dedupes_and_returns(snapshot):
    got = rows_by_key(cleaning.clean_panel(snapshot))
    assert sorted(got) == [
        ("A", "2024-01-03"),
        ("A", "2024-01-04"),
        ("A", "2024-01-05"),
        ("A", "2024-01-09"),
        ("A", "2024-01-10"),
        ("B", "2024-01-03"),
    ]
    assert got[("A", "2024-01-03")]["daily_return"] is None
    assert got[("A", "2024-01-04")]["adj_close"] == 110.0
    assert got[("A", "2024-01-04")]["volume"] == 0
    assert got[("A", "2024-01-04")]["daily_return"] == pytest.approx(0.095310, abs=1e-6)
    assert got[("A", "2024-01-05")]["adj_close"] == 110.0
    assert got[("A", "2024-01-05")]["daily_return"] == 0.0
    assert got[("A", "2024-01-09")]["daily_return"] == pytest.approx(-0.223144, abs=1e-6)
    assert got[("A", "2024-01-10")]["daily_return"] == pytest.approx(0.318454, abs=1e-6)
    assert got[("B", "2024-01-03")]["daily_return"] is None


def test_strict_variant_drops_instead_of_filling(snapshot):
    got = rows_by_key(cleaning.clean_panel(snapshot, strict=True))
    assert ("A", "2024-01-05") not in got
    assert got[("A", "2024-01-09")]["daily_return"] == pytest.approx(math.log(88 / 110), abs=1e-12)


def test_features_on_the_edge_panel(snapshot):
    panel = cleaning.clean_panel(snapshot).filter("ticker = 'A'")
    dd = {r["date"].isoformat(): r for r in features.drawdown(panel).collect()}
    assert [dd[k]["running_peak"] for k in sorted(dd)] == [100, 110, 110, 110, 121]
    assert [round(dd[k]["drawdown"], 9) for k in sorted(dd)] == [0, 0, 0, -0.2, 0]
    ema = {r["date"].isoformat(): r["ema"] for r in features.ema(panel, "adj_close", 3).collect()}
    assert [ema[k] for k in sorted(ema)] == pytest.approx([100, 105, 107.5, 97.75, 109.375])
    mas = features.moving_averages(panel).collect()
    assert all(r["ma_10"] is None and r["ma_30"] is None for r in mas)
    assert risk.max_drawdown(panel).first()["max_drawdown_pct"] == -20.0
    assert risk.cumulative_return_pct(panel).first()["cumulative_return_pct"] == pytest.approx(21.0)


def test_weekday_resampling_adds_the_missing_monday(snapshot):
    panel = cleaning.clean_panel(snapshot).filter("ticker = 'A'")
    grid = {r["date"].isoformat(): r for r in calendars.resample_business_days(panel).collect()}
    assert grid["2024-01-08"]["adj_close"] == 110.0 and grid["2024-01-08"]["filled"]
    assert not grid["2024-01-09"]["filled"]


def test_weekend_rows_are_dropped_before_the_fill(spark):
    # Friday 1, Saturday 2, Tuesday 3.
    snap = raw(
        spark,
        [
            dict(ticker="A", date="2024-01-05", adj_close=1.0),
            dict(ticker="A", date="2024-01-06", adj_close=2.0),
            dict(ticker="A", date="2024-01-09", adj_close=3.0),
        ],
    )
    grid = calendars.resample_business_days(cleaning.clean_panel(snap)).orderBy("date").collect()
    assert [(r["date"], r["adj_close"]) for r in grid] == [
        (d("2024-01-05"), 1.0),
        (d("2024-01-08"), 1.0),
        (d("2024-01-09"), 3.0),
    ]


def test_nan_counts_as_missing(spark):
    snap = raw(
        spark,
        [
            dict(ticker="A", date="2024-01-02", adj_close=float("nan"), price=float("nan")),
            dict(ticker="A", date="2024-01-03", adj_close=10.0),
        ],
    )
    got = cleaning.clean_panel(snap).collect()
    assert [r["date"] for r in got] == [d("2024-01-03")]


def test_only_the_newest_snapshot_is_read(spark):
    import datetime as dt

    rows = raw(
        spark,
        [
            dict(ticker="A", date="2024-01-02", adj_close=1.0, snapshot=dt.date(2026, 3, 2)),
            dict(ticker="A", date="2024-01-02", adj_close=2.0, snapshot=dt.date(2026, 7, 1)),
        ],
    )
    newest = cleaning.newest_snapshot(rows).collect()
    assert [r["adj_close"] for r in newest] == [2.0]


def test_empty_raw_table_fails(spark):
    with pytest.raises(ValueError):
        cleaning.latest_snapshot_date(raw(spark, []))


@pytest.mark.parametrize(
    "rows, failing",
    [
        ([dict(ticker=f"T{i}", date="2024-01-02", adj_close=1.0) for i in range(9)], "ticker_count"),
        ([dict(ticker="T0", date="2024-01-02", adj_close=0.0)], "positive_price"),
    ],
)
def test_gates_fail(spark, rows, failing):
    panel = cleaning.clean_panel(raw(spark, rows))
    gates = {r["check"]: r["passed"] for r in quality.validate_prices(panel).collect()}
    assert gates[failing] is False
    assert gates["max_abs_return"] is False


def test_return_of_exactly_half_fails_the_return_gate(spark):
    from quotewise.sources.tables import PANEL

    rows = [(d("2024-01-02"), f"T{i}", 1.0, 1.0, 1.0, 1.0, 1.0, 1, 0.5 if i == 0 else 0.1) for i in range(10)]
    gates = {r["check"]: r for r in quality.validate_prices(spark.createDataFrame(rows, PANEL)).collect()}
    assert gates["max_abs_return"]["observed"] == 0.5 and gates["max_abs_return"]["passed"] is False
    assert gates["ticker_count"]["passed"] is True


def test_duplicate_and_null_gates(spark):
    from quotewise.sources.tables import PANEL

    rows = [(d("2024-01-02"), "T0", 1.0, 1.0, 1.0, 1.0, 1.0, 1, None)] * 2
    rows.append((d("2024-01-03"), "T0", 1.0, 1.0, 1.0, 1.0, None, 1, None))
    gates = {r["check"]: r for r in quality.validate_prices(spark.createDataFrame(rows, PANEL)).collect()}
    assert gates["unique_grain"]["observed"] == 1.0 and not gates["unique_grain"]["passed"]
    assert gates["no_null_price"]["observed"] == 1.0 and not gates["no_null_price"]["passed"]
