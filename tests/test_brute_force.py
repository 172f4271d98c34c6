"""Queries without reference SQL against brute-force pandas computations."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from builders import panel
from conftest import data_dir

from quotewise.operators import features
from quotewise.plans import inputs, jobs
from quotewise.session import fresh_dir


def test_macd_matches_pandas_ewm(spark):
    rng = np.random.default_rng(13)
    prices = [float(v) for v in 100 * np.exp(np.cumsum(rng.normal(0, 0.02, 250)))]
    got = features.macd(panel(spark, "A", prices)).toPandas().sort_values("date")
    s = pd.Series(prices)
    line = s.ewm(span=12, adjust=False).mean() - s.ewm(span=26, adjust=False).mean()
    signal = line.ewm(span=9, adjust=False).mean()
    assert np.allclose(got["macd"].to_numpy(), line.to_numpy(), rtol=1e-10, atol=1e-12)
    assert np.allclose(got["macd_signal"].to_numpy(), signal.to_numpy(), rtol=1e-10, atol=1e-12)


def test_macd_forgets_a_jump_as_pandas_does(spark):
    prices = [10.0] * 5 + [1e9] + [10.0 + i % 7 for i in range(2500)]
    got = features.macd(panel(spark, "A", prices)).toPandas().sort_values("date")
    s = pd.Series(prices) - prices[0]
    line = s.ewm(span=12, adjust=False).mean() - s.ewm(span=26, adjust=False).mean()
    signal = line.ewm(span=9, adjust=False).mean()
    assert np.allclose(got["macd"].to_numpy(), line.to_numpy(), rtol=1e-9, atol=1e-12)
    assert np.allclose(got["macd_signal"].to_numpy(), signal.to_numpy(), rtol=1e-9, atol=1e-12)


def test_landing_matches_a_pandas_unpivot(spark):
    base = data_dir("sf0.001")
    run = dt.date(2026, 7, 2)
    landed = jobs.extract_raw_snapshot(spark, base, run, warehouse_root=fresh_dir(spark, "test-landing")).toPandas()
    wide = pd.read_parquet(f"{base}/wide_quotes.parquet")
    tickers = [t for t, _ in inputs.watchlist_entries(spark, base)]
    fields = {"Open": "open_price", "High": "high_price", "Low": "low_price", "Close": "close_price", "Adj Close": "adj_close", "Volume": "volume"}
    expected = []
    for _, row in wide.iterrows():
        if row["Date"] < dt.date(2018, 1, 1):
            continue
        for t in tickers:
            bar = row[t]
            vals = {dst: (None if bar is None or bar[src] is None or (isinstance(bar[src], float) and math.isnan(bar[src])) else bar[src]) for src, dst in fields.items()}
            if all(vals[c] is None for c in ("open_price", "high_price", "low_price", "close_price", "adj_close")):
                continue
            expected.append((row["Date"], t, *[vals[c] for c in fields.values()]))
    got = [
        (r.quote_date, r.ticker, *[None if pd.isna(v) else v for v in (r.open_price, r.high_price, r.low_price, r.close_price, r.adj_close, r.volume)])
        for r in landed.itertuples()
    ]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert landed["ingest_seq"].is_unique
    assert set(landed["snapshot_date"]) == {run} and landed["batch_id"].nunique() == 1
    order = landed.sort_values("ingest_seq")
    positions = {t: i for i, t in enumerate(tickers)}
    keys = list(zip(order["quote_date"], order["ticker"].map(positions)))
    assert keys == sorted(keys)


def test_quartiles_are_selected_exactly(spark):
    import numpy as np

    from quotewise.operators import quality

    rng = np.random.default_rng(3)
    for size, accuracy in ((1, 100), (2, 100), (6, 100), (5000, 20), (5003, 100)):
        columns = {c: rng.normal(size=size).round(k % 4) for k, c in enumerate(quality.DESCRIBED)}
        columns["volume"] = np.where(rng.random(size) < 0.6, 0.0, columns["open"])
        frame = spark.createDataFrame([tuple(map(float, r)) for r in zip(*columns.values())], ", ".join(f"{c} double" for c in columns))
        for r in quality._exact_quartiles(frame.repartition(3), accuracy).collect():
            assert np.allclose([r.q25, r.q50, r.q75], np.quantile(columns[r.column_name], [0.25, 0.5, 0.75]), rtol=1e-12)
