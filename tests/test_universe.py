"""Portfolio candidates, risk shares, the yearly return model and the load of the whole universe."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from builders import panel, watchlist
from conftest import data_dir
from pyspark.sql import functions as F

from quotewise.operators import features, portfolio, return_model, warehouse
from quotewise.plans import inputs, jobs
from quotewise.sources.tables import SECURITIES


def _walk(seed: int, n: int = 60) -> list[float]:
    rnd, prices = random.Random(seed), [100.0]
    for _ in range(n - 1):
        prices.append(prices[-1] * math.exp(rnd.gauss(0, 0.02)))
    return prices


def _securities(spark, rows):
    when = dt.datetime(2026, 1, 1)
    full = [(i, t, name, sector, None, None, None, None, None, when + dt.timedelta(days=age)) for i, (t, name, sector, age) in enumerate(rows)]
    return spark.createDataFrame(full, SECURITIES)


def test_best_weight_is_the_lowest_of_all_weights(spark):
    prices = {t: _walk(i) for i, t in enumerate("ABXYZ")}
    prices["Y"] = prices["A"]
    p = panel(spark, "A", prices["A"])
    for t in "BXYZ":
        p = p.union(panel(spark, t, prices[t][: 3 if t == "Z" else None]))
    got = {r["ticker"]: r for r in portfolio.diversification_candidates(p, watchlist(spark, ["A", "B"])).collect()}
    assert set(got) == {"X", "Y", "Z"} and got["Z"]["n_days"] == 2 and got["Z"]["best_weight"] is None
    returns = {t: np.diff(v) / v[:-1] for t, v in ((t, np.array(v)) for t, v in prices.items())}
    own = (returns["A"] + returns["B"]) / 2
    for t in "XY":
        volatility = [np.std((1 - w) * own + w * returns[t], ddof=1) * math.sqrt(252) for w in np.linspace(0, 1, 1001)]
        assert got[t]["portfolio_volatility"] == pytest.approx(volatility[0])
        assert got[t]["best_volatility"] == pytest.approx(min(volatility), rel=1e-5)
        assert got[t]["best_weight"] == pytest.approx(np.argmin(volatility) / 1000, abs=1e-3)


def test_a_candidate_equal_to_the_portfolio_gets_no_weight(spark):
    p = panel(spark, "A", _walk(1)).union(panel(spark, "X", _walk(1)))
    row = portfolio.diversification_candidates(p, watchlist(spark, ["A"])).first()
    assert row["best_weight"] == 0 and row["best_volatility"] == row["portfolio_volatility"]


def test_risk_shares_of_copies_and_constant_series(spark):
    series = {"XCMP": _walk(1), "M": _walk(1), "P": _walk(2), "Q": _walk(2), "C": [5.0] * 60, "N": _walk(3)}
    p = None
    for t, prices in series.items():
        p = panel(spark, t, prices) if p is None else p.union(panel(spark, t, prices))
    sec = _securities(spark, [("M", "", "one", 0), ("C", "", "one", 0), ("P", "", "old", 0), ("P", "", "two", 1), ("Q", "", "two", 0), ("N", "", None, 0)])
    got = {r["ticker"]: tuple(r)[1:] for r in portfolio.risk_attribution(p, sec).collect()}
    assert set(got) == {"M", "P", "Q", "C", "N"}
    assert got["M"] == pytest.approx((59, 1, 0, 0))  # the benchmark itself, beside a peer that never moves
    assert got["P"][1] + got["P"][2] == pytest.approx(1) and got["P"][3] == pytest.approx(0, abs=1e-9)
    assert got["C"] == (59, None, None, None) and got["N"] == (0, None, None, None)


def _expected_backtest(rows, inputs_):
    rows = rows.sort_values(["ticker", "date"])
    rows["test_year"] = rows.groupby("ticker")["date"].shift(-1).map(lambda d: d.year if d == d and d is not None else None)
    rows = rows.dropna(subset=["test_year", *inputs_, "target_next_return"])
    out = {}
    for year in sorted(rows["test_year"].unique()):
        train, test = rows[rows["test_year"] < year], rows[rows["test_year"] == year]
        if len(train):
            design = lambda r: np.column_stack([np.ones(len(r)), r[list(inputs_)].to_numpy(float)])
            model = np.linalg.lstsq(design(train), train["target_next_return"].to_numpy(float), rcond=None)[0]
            test = test.assign(error=test["target_next_return"] - design(test) @ model)
            for ticker, r in test.groupby("ticker"):
                out[ticker, int(year)] = (len(r), np.sqrt((r["error"] ** 2).mean()), np.sqrt((r["target_next_return"] ** 2).mean()))
    return out


def test_yearly_model_equals_plain_least_squares(spark):
    table = features.feature_table(inputs.clean_prices(spark, data_dir("sf0.001"), "watchlist"))
    want = _expected_backtest(table.toPandas(), return_model.INPUTS)
    got = {(r["ticker"], r["test_year"]): tuple(r)[2:] for r in return_model.yearly_backtest(table).collect()}
    assert set(got) == set(want) and len(got) > 50
    for key, row in got.items():
        assert row == pytest.approx(want[key], rel=1e-8)


def test_later_prices_leave_earlier_years_alone(spark):
    prices = _walk(5, 900)
    run = lambda p: {r["test_year"]: tuple(r) for r in return_model.yearly_backtest(features.feature_table(panel(spark, "A", p, "2022-01-03"))).collect()}
    whole, changed = run(prices), run(prices[:800] + [3 * x for x in prices[800:]])
    assert sorted(whole) == [2023, 2024] and whole[2023] == pytest.approx(changed[2023]) and whole[2024] != changed[2024]


def test_new_securities_get_new_keys_and_old_ones_keep_theirs(spark):
    seeded = warehouse.dim_ticker_from_watchlist(watchlist(spark, ["B", "A"]))
    first = warehouse.extend_dim_ticker(seeded, _securities(spark, [("D", "old", None, 0), ("D", "x" * 120, None, 1), ("A", "other", None, 0), ("LONGTICKER1", "", None, 0)]))
    again = warehouse.extend_dim_ticker(first, _securities(spark, [("C", "c", "s", 0), ("D", "new", None, 9), ("a", "a", None, 0)]))
    rows = {r["ticker"]: r for r in again.collect()}
    assert {t: r["ticker_key"] for t, r in rows.items()} == {"B": 1, "A": 2, "D": 3, "C": 4, "a": 5}
    assert rows["D"]["company_name"] == "x" * 100 and rows["A"]["company_name"] == "A Corp"


def test_suspect_tickers_name_every_reason(spark):
    p = panel(spark, "GOOD", [1.0, 1.1]).union(panel(spark, "JUMP", [1.0, 2.0])).union(panel(spark, "ZERO", [1.0, 0.0]))
    p = p.union(panel(spark, "HUGE", [2e8, 2e8], "2030-01-01")).union(panel(spark, "NEW", [1.0]))
    dim = warehouse.dim_ticker_from_watchlist(watchlist(spark, ["GOOD", "JUMP", "ZERO", "HUGE"]))
    got = {r["ticker"]: r["reasons"] for r in warehouse.suspect_tickers(p, dim, "2018-01-01", "2027-12-31").collect()}
    assert got == {
        "JUMP": ["return too large"],
        "ZERO": ["price not above zero"],
        "HUGE": ["price too large", "date outside the calendar"],
        "NEW": ["not in the ticker dimension"],
    }


def test_universe_and_watchlist_loads_share_one_dimension(spark, tmp_path):
    root, base = str(tmp_path / "wh"), data_dir("sf0.001")
    universe = jobs.load_universe_warehouse(spark, base, root)
    keys = {r["ticker"]: r["ticker_key"] for r in jobs.read_warehouse_table(spark, root, "dim_ticker").collect()}
    assert len(keys) > 10 and universe.select("ticker_key").distinct().count() > 10
    held = jobs.Warehouse(root).star.read(spark, "held_back")
    assert held.count() > 0 and held.filter(F.size("reasons") == 0).count() == 0
    assert jobs.load_star_schema(spark, base, root).select("ticker_key").distinct().count() == 10
    assert {r["ticker"]: r["ticker_key"] for r in jobs.read_warehouse_table(spark, root, "dim_ticker").collect()} == keys
