"""Features and risk measures on constant, rising and known series, plus properties."""

from __future__ import annotations

import math

import pytest
from builders import panel
from pyspark.sql import functions as F

from quotewise.operators import backtest, features, quality, risk
from quotewise.sources.tables import PANEL


def test_constant_prices_raise_nothing_and_give_nulls(spark):
    p = panel(spark, "A", [50.0] * 40)
    ft = features.feature_table(p).orderBy("date").collect()
    assert all(r["rsi_14"] is None and r["boll_pos"] is None for r in ft)
    assert all(r["vol_30"] is None for r in ft[:30]) and all(r["vol_30"] == 0.0 for r in ft[30:])
    assert all(r["macd"] == 0.0 and r["macd_signal"] == 0.0 for r in ft)
    corr = risk.correlation_with(p.union(panel(spark, "XCMP", [float(i + 1) for i in range(40)])), "XCMP").collect()
    assert corr[0]["correlation"] is None


def test_rising_prices(spark):
    p = panel(spark, "A", [float(10 + i) for i in range(40)])
    ft = features.feature_table(p).orderBy("date").collect()
    assert all(r["rsi_14"] is None for r in ft[:14])
    assert all(r["rsi_14"] == 100.0 for r in ft[14:])
    assert all(r["drawdown"] == 0.0 for r in ft)


def test_feature_ranges_on_a_random_walk(spark):
    import random

    rnd = random.Random(7)
    prices, x = [], 100.0
    for _ in range(300):
        x *= math.exp(rnd.gauss(0, 0.02))
        prices.append(x)
    ft = features.feature_table(panel(spark, "A", prices)).collect()
    assert all(r["rsi_14"] is None or 0 <= r["rsi_14"] <= 100 for r in ft)
    assert all(r["drawdown"] <= 0 for r in ft)


def test_kurtosis_and_quartiles_of_known_values(spark):
    vals = [1, 2, 3, 4, 10, 20]
    rows = spark.createDataFrame(
        [(None, "K", 1.0, 1.0, 1.0, 1.0, 1.0, 1, float(v)) for v in vals], PANEL
    ).withColumn("date", F.expr("date_add(date'2024-01-01', cast(daily_return as int))"))
    k = risk.excess_kurtosis(rows).first()
    assert k["n"] == 6 and k["excess_kurtosis"] == pytest.approx(2.195369, abs=1e-6)
    d = {r["column_name"]: r for r in quality.describe_prices(rows).collect()}
    assert (d["daily_return"]["q25"], d["daily_return"]["q50"], d["daily_return"]["q75"]) == pytest.approx((2.25, 3.5, 8.5))


def test_naive_error_example(spark):
    rows = spark.createDataFrame([("A", 100.0, 100.0), ("A", 110.0, 100.0), ("A", 120.0, 100.0)], "t string, actual double, f double")
    got = rows.groupBy("t").agg(*backtest.error_columns(F.col("actual"), F.col("f"))).first()
    assert got["rmse"] == pytest.approx(12.909944, abs=1e-6)
    model = spark.createDataFrame([("A", 100.0, 102.0), ("A", 110.0, 108.0), ("A", 120.0, 126.0)], "t string, actual double, f double")
    m = model.groupBy("t").agg(*backtest.error_columns(F.col("actual"), F.col("f"))).first()
    assert (m["mae"], m["rmse"], m["mape"]) == pytest.approx((3.333333, 3.829708, 2.939394), abs=1e-6)


def test_one_ticker_never_changes_another(spark):
    a = panel(spark, "A", [float(10 + (i % 7)) for i in range(60)])
    b = panel(spark, "B", [float(30 - (i % 5)) for i in range(60)])
    alone = sorted(features.feature_table(a).collect())
    together = sorted(features.feature_table(a.union(b)).filter("ticker = 'A'").collect())
    assert alone == together


def test_results_do_not_depend_on_partitioning(spark):
    a = panel(spark, "A", [float(10 + (i % 7)) for i in range(60)]).union(panel(spark, "B", [float(30 - (i % 5)) for i in range(60)]))
    one = sorted(features.feature_table(a.coalesce(1)).collect())
    many = sorted(features.feature_table(a.repartition(7)).collect())
    assert one == many


def test_appending_rows_changes_only_the_last_label(spark):
    prices = [float(10 + (i % 9)) for i in range(80)]
    short = {r["date"]: r for r in features.feature_table(panel(spark, "A", prices[:60])).collect()}
    long = {r["date"]: r for r in features.feature_table(panel(spark, "A", prices)).collect()}
    last = max(short)
    for day, row in short.items():
        other = long[day].asDict()
        mine = row.asDict()
        if day == last:
            mine.pop("target_next_return")
            other.pop("target_next_return")
        assert mine == other


def test_histogram_counts_add_up(spark):
    p = panel(spark, "A", [float(10 + (i * 7919 % 13)) for i in range(200)])
    hist = risk.return_histogram(p).collect()
    n = p.filter("daily_return is not null").count()
    assert len(hist) == 100 and sum(r["count"] for r in hist) == n


def test_distributed_positions_match_a_sort(spark):
    from quotewise.functions.ranking import positions, rank_desc

    vals = [(f"T{i:03d}", float(i % 17) if i % 11 else None) for i in range(300)]
    df = spark.createDataFrame(vals, "ticker string, value double")
    got = {r["ticker"]: r["position"] for r in positions(df, [F.col("value").desc_nulls_last(), F.col("ticker")]).collect()}
    expected = sorted(vals, key=lambda t: (t[1] is None, -(t[1] or 0), t[0]))
    assert got == {t: i + 1 for i, (t, _) in enumerate(expected)}
    ranks = {r["ticker"]: r["rank"] for r in rank_desc(df, "value", "ticker").collect()}
    for t, v in vals:
        want = None if v is None else 1 + sum(1 for _, w in vals if w is not None and w > v)
        assert ranks[t] == want


def test_pair_correlation_matches_numpy_when_dates_straddle_batches(spark):
    import numpy as np
    import pandas as pd

    rng = np.random.default_rng(9)
    dates = pd.date_range("2024-01-01", periods=60, freq="D").date
    rows = []
    for t in ("A", "B", "C"):
        for i, day in enumerate(dates):
            if (t == "C" and i % 4 == 0) or (t == "B" and i % 7 == 3):
                continue
            rows.append((day, t, 1.0, 1.0, 1.0, 1.0, 1.0, 1, float(rng.normal())))
    p = spark.createDataFrame(rows, PANEL)
    universe = spark.createDataFrame([("A",), ("B",), ("C",)], "ticker string")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    try:
        got = {(r["ticker_a"], r["ticker_b"]): r for r in risk.return_correlation(p, universe).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    frame = pd.DataFrame(rows, columns=[f.name for f in PANEL.fields]).pivot(index="date", columns="ticker", values="daily_return")
    for a in "ABC":
        for b in "ABC":
            if a == b:
                continue
            both = frame[[a, b]].dropna()
            assert got[(a, b)]["n_dates"] == len(both)
            assert got[(a, b)]["correlation"] == pytest.approx(np.corrcoef(both[a], both[b])[0, 1], abs=1e-12)


def test_pair_correlation_spans_blocks_and_keeps_pairs_without_shared_dates(spark):
    up, down = [1.0, 2.0, 3.0, 5.0, 4.0], [9.0, 8.0, 9.5, 7.0, 7.5]
    p = panel(spark, "A", up).union(panel(spark, "B", down)).union(panel(spark, "C", up, start="2025-01-01")).union(panel(spark, "D", [1.0]))
    universe = spark.createDataFrame([(t,) for t in "ABCD"], "ticker string")
    results = [
        {(r.ticker_a, r.ticker_b): (r.n_dates, r.correlation) for r in risk.return_correlation(p, universe, block=k).collect()}
        for k in (1, 3, 256)
    ]
    assert results[0].keys() == results[1].keys() == results[2].keys() == {(a, b) for a in "ABCD" for b in "ABCD" if a != b}
    assert results[2]["A", "C"] == results[0]["C", "A"] == results[1]["D", "A"] == (0, None)
    assert results[0]["A", "B"] == pytest.approx(results[2]["A", "B"])


def test_drawdown_of_exactly_the_threshold_counts(spark):
    found = risk.drawdown_episodes(panel(spark, "A", [100.0, 80.0, 101.0])).collect()
    assert [r.max_drawdown_pct for r in found] == [-20.0]


def test_positions_do_not_depend_on_exchange_reuse(spark):
    from quotewise.functions.ranking import positions

    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        frame = spark.range(50_000).selectExpr("id * 7919 % 50021 as v")
        wrong = positions(frame, [frame.v.asc()], "n", num_partitions=13)
        order = sorted(r.v for r in frame.collect())
        assert [r.n for r in sorted(wrong.collect())] == list(range(1, len(order) + 1))
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
