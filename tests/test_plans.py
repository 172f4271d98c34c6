"""Physical plans: shuffles, pushdown and join strategies stay as designed."""

from __future__ import annotations

import re

from builders import panel
from conftest import data_dir

from quotewise.operators import features
from quotewise.plans import analytics, inputs


def plan_text(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")


def executed(df) -> str:
    df.limit(1).collect()
    return plan_text(df)


def test_feature_table_shuffles_twice(spark):
    panel = inputs.clean_prices(spark, data_dir("sf0.001"), "watchlist")
    plan = plan_text(features.feature_table(panel))
    shuffles = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    # One shuffle for the first-landed dedupe on (date, ticker), one by ticker
    # shared by every window, moving averages included; the watchlist is broadcast.
    assert len(shuffles) == 2, plan
    assert shuffles[0].startswith("ticker") and shuffles[1].startswith("date"), shuffles
    assert "Python" not in plan and "Pandas" not in plan
    assert "BroadcastHashJoin" in plan


def test_macd_sorts_the_panel_once(spark):
    plan = plan_text(features.macd(panel(spark, "A", [1.0, 2.0])))
    assert plan.count("Sort [") == 1, plan


def test_feature_table_sorts_the_panel_once(spark):
    plan = plan_text(features.feature_table(panel(spark, "A", [1.0, 2.0])))
    assert plan.count("Sort [") == 1, plan


def test_newest_snapshot_filter_reaches_the_scan(spark):
    panel = inputs.clean_prices(spark, data_dir("sf0.001"))
    plan = plan_text(panel)
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(snapshot_date", plan), plan
    scan = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert "batch_id" not in scan and "quote_date" in scan


def test_no_cartesian_or_nested_loop_joins(spark):
    base = data_dir("sf0.001")
    for name in (
        "value_and_downside",
        "risk_profile",
        "benchmark_correlation",
        "return_correlation",
        "describe_prices",
        "naive_forecast_errors",
        "resample_business_days",
        "future_sessions",
        "audit_report",
        "rank_by_metric",
    ):
        plan = executed(getattr(analytics, name)(spark, base))
        assert "CartesianProduct" not in plan, name
        assert "BroadcastNestedLoopJoin" not in plan, name


def test_python_runs_only_in_kernels(spark):
    base = data_dir("sf0.001")
    for name in ("clean_prices", "risk_profile", "drawdown", "describe_prices", "walk_forward_folds"):
        plan = executed(getattr(analytics, name)(spark, base))
        assert "Python" not in plan and "ArrowEvalPython" not in plan, name
