"""Calendars, folds, the forecast store, publication and the CSV round trip."""

from __future__ import annotations

import datetime as dt

import pytest
from builders import d, panel, raw
from pyspark.sql import functions as F

from quotewise.operators import backtest, calendars, cleaning, warehouse
from quotewise.plans import jobs
from quotewise.session import fresh_dir
from quotewise.sources.tables import PANEL, STORED_FORECASTS
from quotewise.sources.versioned import VersionedTables


def test_dim_date_size_and_month_ends(spark):
    dim = calendars.build_dim_date(spark)
    assert dim.count() == 3652
    assert dim.filter("is_month_end").count() == 120
    first = dim.orderBy("date_key").first()
    assert (first["date_key"], first["month_name"], first["day_of_week"]) == (20180101, "January", "Monday")


def test_weekday_grid_and_reference_cutoffs(spark):
    days = []
    day = d("2018-01-02")
    while day <= d("2026-07-07"):
        if day.weekday() < 5:
            days.append(day)
        day += dt.timedelta(days=1)
    grid = spark.createDataFrame([("X", x, 1.0 + i % 3, False) for i, x in enumerate(days)], "ticker string, date date, adj_close double, filled boolean")
    assert grid.count() == 2221
    folds = {r["fold"]: r["cutoff_date"] for r in backtest.walk_forward_folds(grid).collect()}
    assert [folds[i] for i in range(5)] == [d("2026-05-26"), d("2026-01-06"), d("2025-08-19"), d("2025-04-01"), d("2024-11-12")]


def test_future_weekdays_after_the_last_date(spark):
    last = spark.createDataFrame([("X", d("2026-07-07"))], "ticker string, last_date date")
    days = calendars.future_business_days(last).orderBy("step").collect()
    assert (days[0]["date"], days[-1]["date"], len(days)) == (d("2026-07-08"), d("2026-08-18"), 30)


def test_future_sessions_skip_holidays(spark):
    last = spark.createDataFrame([("X", d("2026-07-07"))], "ticker string, last_date date")
    hol = spark.createDataFrame(
        [(d("2026-07-08"), "XEXA", "a"), (d("2026-07-08"), "XEXA", "a"), (d("2026-07-09"), "OTHER", "b")],
        "holiday_date date, market string, holiday_name string",
    )
    days = calendars.future_sessions(last, hol).orderBy("step").collect()
    assert days[0]["date"] == d("2026-07-09") and len(days) == 30


def test_replacing_a_model_keeps_the_others(spark):
    store = spark.createDataFrame(
        [(1, 20260101, 1, "A", 1, None, None, d("2026-01-01")), (2, 20260101, 1, "B", 2, None, None, d("2026-01-01"))],
        "forecast_id long, date_key int, ticker_key int, model_name string, forecast_value int, lower_bound int, upper_bound int, run_date date",
    ).select([F.col(f.name).cast(f.dataType) for f in STORED_FORECASTS.fields])
    new = spark.createDataFrame([(1, 1, 20260102, 5.0, None, None, d("2026-02-01"))], "ticker_key int, step int, date_key int, forecast_value double, lower_bound double, upper_bound double, run_date date")
    after = warehouse.replace_model_rows(store, new, "A").collect()
    by_model = {}
    for r in after:
        by_model.setdefault(r["model_name"], []).append(r)
    assert [r["forecast_id"] for r in by_model["B"]] == [2]
    assert len(by_model["A"]) == 1 and by_model["A"][0]["forecast_id"] not in (1, 2)


def test_publication_is_atomic_and_reruns_append(spark):
    root = fresh_dir(spark, "test-versions")
    store = VersionedTables(root)
    assert store.latest(spark) is None
    staged = store.stage(spark, {"t": spark.range(3)})
    assert store.latest(spark) is None
    store.commit(spark, staged)
    assert store.read(spark, "t").count() == 3
    store.publish(spark, {"t": spark.range(5)})
    assert store.read(spark, "t").count() == 5


def test_failed_gate_keeps_the_published_panel(spark, tmp_path):
    base = str(tmp_path)
    # Ten tickers, one of which jumps by more than the log-return limit on its second day.
    rows = []
    for i in range(10):
        rows.append(dict(ticker=f"T{i}", date="2024-01-02", adj_close=10.0))
        rows.append(dict(ticker=f"T{i}", date="2024-01-03", adj_close=10.5 if i else 30.0))
    raw(spark, rows).write.parquet(f"{base}/raw_quotes.parquet")
    from builders import watchlist

    watchlist(spark, [f"T{i}" for i in range(10)]).write.parquet(f"{base}/watchlist.parquet")
    wh = fresh_dir(spark, "test-wh")
    with pytest.raises(jobs.GateFailure):
        jobs.clean_latest_snapshot(spark, base, wh)
    assert jobs.Warehouse(wh).panel.newest(spark) is None


def test_csv_export_round_trip_and_malformed_rows(spark):
    wh = fresh_dir(spark, "test-export")
    p = panel(spark, "A", [10.0, 10.1234567891234, 0.0, 9.5]).union(panel(spark, "B ", [1.0, 2.0])).union(panel(spark, "C,D", [3.0]))
    folder = jobs.export_csv(spark, p, "clean_prices", wh)
    back = jobs.read_prices_csv(spark, folder)
    assert sorted(back.collect()) == sorted(p.collect())
    bad = fresh_dir(spark, "test-bad-csv")
    spark.createDataFrame([("2024-01-01", "A", "x")], "date string, ticker string, open string").write.option("header", "true").csv(bad)
    with pytest.raises(Exception):
        jobs.read_prices_csv(spark, bad).collect()


def test_dedupe_keeps_first_landed_even_if_incomplete(spark):
    snap = raw(
        spark,
        [
            dict(seq=5, ticker="A", date="2024-01-02", adj_close=10.0, open_price=None),
            dict(seq=9, ticker="A", date="2024-01-02", adj_close=11.0),
        ],
    )
    row = cleaning.clean_panel(snap).first()
    assert row["adj_close"] == 10.0 and row["open"] is None


def test_surrogate_keys_drop_unknown_tickers(spark):
    from builders import watchlist

    p = panel(spark, "A", [1.0, 2.0]).union(panel(spark, "ZZZ", [1.0]))
    keyed, dropped = warehouse.attach_surrogate_keys(p, warehouse.dim_ticker_from_watchlist(watchlist(spark, ["A"])))
    assert keyed.count() == 2
    assert [(r["ticker"], r["dropped_rows"]) for r in dropped.collect()] == [("ZZZ", 1)]


def test_panel_schema_is_declared(spark):
    assert panel(spark, "A", [1.0]).schema == PANEL


def test_refresh_resumes_after_a_stop_and_serves_changed_prices(spark, tmp_path):
    import os

    from conftest import data_dir

    source = data_dir("sf0.001")
    base = tmp_path / "landed"
    base.mkdir()
    for name in os.listdir(source):
        if name != "wide_quotes.parquet":
            os.symlink(os.path.join(source, name), base / name)
    wide = spark.read.parquet(f"{source}/wide_quotes.parquet")
    wide.write.parquet(str(base / "wide_quotes.parquet"))
    root = fresh_dir(spark, "test-refresh")
    landed = lambda: jobs.Warehouse(root).raw.versions.commits(spark).count()

    jobs.extract_raw_snapshot(spark, str(base), jobs.DEFAULT_RUN_DATE, warehouse_root=root)  # a run that stopped here
    first = sorted(jobs.refresh_warehouse(spark, str(base), warehouse_root=root).collect())
    assert landed() == 1
    assert sorted(jobs.refresh_warehouse(spark, str(base), warehouse_root=root).collect()) == first
    assert landed() == 2
    assert jobs.Warehouse(root).star.read(spark, "dim_date").filter("is_trading_day").count() > 0

    doubled = [F.col(c).withField("`Adj Close`", F.col(c)["Adj Close"] * 2).alias(c) if c != "Date" else F.col(c) for c in wide.columns]
    wide.select(doubled).write.mode("overwrite").parquet(str(base / "wide_quotes.parquet"))
    after = {(r.date_key, r.ticker_key): r.adj_close for r in jobs.refresh_warehouse(spark, str(base), warehouse_root=root).collect()}
    assert all(abs(float(after[r.date_key, r.ticker_key]) - 2 * float(r.adj_close)) < 0.001 for r in first)


def test_dimension_rules_stop_a_load(spark):
    rows = [(1, "A", "x" * 200, "s", None), (1, "A", "ok", "s", None)]
    dim = spark.createDataFrame(rows, "ticker_key int, ticker string, company_name string, sector string, industry string")
    broken = {r.rule for r in warehouse.dimension_violations(dim).collect() if r.v}
    assert broken == {"ticker_key", "ticker_unique", "company_name_length"}
