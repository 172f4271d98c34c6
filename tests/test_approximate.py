"""Approximate statistics stay within their stated error bounds."""

from __future__ import annotations

from conftest import data_dir
from pyspark.sql import functions as F

from quotewise.plans import analytics, inputs
from quotewise.operators import features


def _rank_window(values, q):
    values = sorted(values)
    n = len(values)
    exact_pos = (n - 1) * q + 1
    lo, hi = exact_pos - 0.01 * n, exact_pos + 0.01 * n
    return {v for i, v in enumerate(values, start=1) if lo <= i <= hi}


def test_describe_quartiles_within_rank_error(spark):
    base = data_dir("sf0.001")
    approx = {r["column_name"]: r for r in analytics.describe_prices_approx(spark, base).collect()}
    exact = {r["column_name"]: r for r in analytics.describe_prices(spark, base).collect()}
    panel = inputs.clean_prices(spark, base).toPandas()
    for col, row in approx.items():
        values = panel[col].dropna().astype(float).tolist()
        for name, q in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert row[name] in _rank_window(values, q), (col, name)
        for stat in ("count", "mean", "std", "min", "max"):
            assert row[stat] == exact[col][stat]


def test_volatility_median_within_rank_error(spark):
    base = data_dir("sf0.001")
    approx = {r["ticker"]: r for r in analytics.volatility_regime_approx(spark, base).collect()}
    vols = features.annualized_volatility(inputs.clean_prices(spark, base)).toPandas()
    for ticker, row in approx.items():
        values = vols.loc[vols["ticker"] == ticker, "vol_30"].dropna().tolist()
        if not values:
            assert row["median_vol"] is None
            continue
        assert row["median_vol"] in _rank_window(values, 0.5)


def test_distinct_ticker_estimate_within_five_percent(spark):
    base = data_dir("sf0.01")
    raw = inputs.raw_quotes(spark, base)
    counts = raw.groupBy("snapshot_date").agg(F.count_distinct("ticker").alias("n")).collect()
    exact = {r["snapshot_date"]: r["n"] for r in counts}
    for r in analytics.approx_distinct_tickers(spark, base).collect():
        assert abs(r["approx_tickers"] - exact[r["snapshot_date"]]) <= round(0.05 * exact[r["snapshot_date"]])
        assert r["approx_tickers"] >= 1
