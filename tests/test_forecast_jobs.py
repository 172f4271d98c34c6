"""Forecast and backtest jobs: laws that hold whatever order the optimiser picks."""

from __future__ import annotations

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from quotewise.operators import backtest
from quotewise.plans import jobs
from quotewise.session import fresh_dir
from quotewise.sources.tables import read_table


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.001")


def test_arima_forecasts_replace_only_their_model(spark, base):
    wh = fresh_dir(spark, "test-forecast")
    new = jobs.forecast_arima_job(spark, base, warehouse_root=wh)
    rows = new.collect()
    assert len(rows) == 300
    assert all(r["lower_bound"] <= r["forecast_value"] <= r["upper_bound"] for r in rows)
    assert {r["model_name"] for r in rows} == {"ARIMA"}
    store = jobs.read_warehouse_table(spark, wh, "fact_forecasts")
    stored = read_table(spark, base, "stored_forecasts")
    others_before = sorted(stored.filter(F.col("model_name") != "ARIMA").collect())
    others_after = sorted(store.filter(F.col("model_name") != "ARIMA").collect())
    assert others_before == others_after
    assert store.select("forecast_id").distinct().count() == store.count()


def test_naive_replacement_is_repeatable(spark, base):
    wh = fresh_dir(spark, "test-naive")
    first = jobs.replace_naive_forecasts(spark, base, warehouse_root=wh)
    second = jobs.replace_naive_forecasts(spark, base, warehouse_root=wh)
    key = ["model_name", "ticker_key", "date_key", "run_date", "forecast_value"]
    assert sorted(first.select(*key).collect()) == sorted(second.select(*key).collect())
    naive = second.filter(F.col("model_name") == "NAIVE")
    assert naive.count() == 300 and naive.filter(F.col("lower_bound").isNotNull()).count() == 0


def test_backtest_rows_and_scores(spark, base):
    wh = fresh_dir(spark, "test-backtest")
    results = jobs.backtest_arima_job(spark, base, warehouse_root=wh).collect()
    assert len(results) == 10 * len({r["cutoff_date"] for r in results if r["ticker"] == results[0]["ticker"]})
    for r in results:
        assert r["order"].startswith("(") and ", 1, " in r["order"]
        assert r["naive_rmse"] >= 0 and r["model_rmse"] >= 0
        if r["naive_rmse"] > 0:
            assert r["skill_vs_naive"] == pytest.approx(1 - r["model_rmse"] / r["naive_rmse"])


def test_summary_rounds_half_even_and_skips_null_skills(spark):
    rows = spark.createDataFrame(
        [("A", 1.0, 2.0, 1.0, 0.0625), ("A", 1.0, 2.0, 1.0, None), ("A", 1.0, 2.0, 1.0, 0.0625)],
        "ticker string, model_rmse double, naive_rmse double, model_mape double, skill_vs_naive double",
    )
    summary = backtest.backtest_summary(rows).first()
    assert summary["skill_vs_naive"] == 0.062
    overall = backtest.backtest_overall(rows.withColumn("naive_mape", F.lit(2.0))).first()
    assert overall["folds"] == 3 and overall["skill"] == pytest.approx(0.0625)
