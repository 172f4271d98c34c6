"""How good stored forecasts turned out to be, once prices are known.

Forecast rows meet the clean panel on exact ticker and date, so dates without
a price (holidays, the future) are never judged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.operators.backtest import skill

BASELINE = "NAIVE"


def _actuals(panel: DataFrame) -> DataFrame:
    return panel.select("ticker", F.col("date").alias("forecast_date"), F.col("adj_close").alias("actual"))


def forecast_scorecard(archive: DataFrame, panel: DataFrame) -> DataFrame:
    """Errors of every past run per ticker and model, beside the last-value forecasts of the same run and date."""
    rows = archive.filter("forecast_value is not null").select(
        "ticker", "run_date", "forecast_date", "model_name", "archive_id", F.col("forecast_value").cast("double").alias("forecast")
    )
    same = ["ticker", "run_date", "forecast_date"]
    baseline = rows.filter(F.col("model_name") == BASELINE).groupBy(*same).agg(F.max_by("forecast", "archive_id").alias("baseline"))
    models = rows.filter(F.col("model_name") != BASELINE)
    scored = models.join(baseline, same).join(_actuals(panel).filter("actual > 0"), ["ticker", "forecast_date"])
    error = {c: F.col("actual") - F.col(c) for c in ("forecast", "baseline")}
    rmse = {c: F.sqrt(F.avg(e * e)) for c, e in error.items()}
    mape = {c: 100 * F.avg(F.abs(e) / F.col("actual")) for c, e in error.items()}
    return scored.groupBy("ticker", "run_date", "model_name").agg(
        F.count(F.lit(1)).alias("n_scored"),
        rmse["forecast"].alias("model_rmse"),
        rmse["baseline"].alias("naive_rmse"),
        mape["forecast"].alias("model_mape"),
        mape["baseline"].alias("naive_mape"),
        skill(rmse["forecast"], rmse["baseline"]).alias("skill_vs_naive"),
    )


def forecast_interval_coverage(forecasts: DataFrame, panel: DataFrame) -> DataFrame:
    """Share of known prices inside the stored bounds, per model and ticker.

    ``forecasts`` holds model_name, ticker, forecast_date, lower_bound and
    upper_bound; every row counts, repeats included.
    """
    lower, upper = F.col("lower_bound").cast("double"), F.col("upper_bound").cast("double")
    met = forecasts.join(_actuals(panel), ["ticker", "forecast_date"], "left")
    judged = F.col("actual").isNotNull() & lower.isNotNull() & upper.isNotNull()
    counts = met.groupBy("model_name", "ticker").agg(
        F.count_if(judged).alias("n_judged"), F.count_if(judged & F.col("actual").between(lower, upper)).alias("n_inside")
    )
    return counts.withColumn("coverage", F.try_divide("n_inside", "n_judged"))
