"""Walk-forward folds, the last-value baseline, and forecast scoring.

Folds are found with one window pass over each weekday-filled series: a row
is a fold's cutoff when its row number equals n - horizon - step * i, and the
test window's dates come from ``lead``. Test rows are matched to their fold
by arithmetic on row numbers, so scoring never copies a series per fold;
only model fitting, which needs each training window, does (at most
``folds`` copies of a bounded series).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotewise.functions.columns import safe_div, series_window
from quotewise.operators.features import with_rise, with_smoothing

HORIZON = 30
FOLDS = 5
FOLD_STEP = 100
MIN_TRAIN = 100
#: Prices that differ by no more than this share count as the same.
SAME_PRICE = 1e-9


def numbered_series(grid: DataFrame) -> DataFrame:
    """Rows numbered 1..n per ticker in date order, with n on every row."""
    w = series_window()
    return grid.select(
        "*",
        F.row_number().over(w).alias("rn"),
        F.count(F.lit(1)).over(Window.partitionBy("ticker")).alias("n"),
    )


def _fold_of(offset: Column, step: int, folds: int) -> Column:
    """Fold index i for which offset == step * i, else NULL."""
    i = F.floor(offset / step).cast("int")
    return F.when((offset >= 0) & (offset % step == 0) & (i < folds), i)


def walk_forward_folds(
    grid: DataFrame, horizon: int = HORIZON, folds: int = FOLDS, step: int = FOLD_STEP, min_train: int = MIN_TRAIN
) -> DataFrame:
    """One row per (ticker, fold): cut, cutoff_date, test_start, test_end.

    cut = n - horizon - step * fold; folds whose cut is below ``min_train``
    are left out.
    """
    num = numbered_series(grid)
    w = series_window()
    offset = F.col("n") - horizon - F.col("rn")
    marked = num.select(
        "ticker",
        "date",
        "rn",
        _fold_of(offset, step, folds).alias("fold"),
        F.lead("date", 1).over(w).alias("test_start"),
        F.lead("date", horizon).over(w).alias("test_end"),
    )
    cut_rows = marked.filter(F.col("fold").isNotNull() & (F.col("rn") >= min_train))
    return cut_rows.select(
        "ticker",
        "fold",
        F.col("rn").cast("int").alias("cut"),
        F.col("date").alias("cutoff_date"),
        "test_start",
        "test_end",
    )


def test_rows(
    grid: DataFrame,
    horizon: int = HORIZON,
    folds: int = FOLDS,
    step: int = FOLD_STEP,
    min_train: int = MIN_TRAIN,
    known: tuple[str, ...] = (),
) -> DataFrame:
    """Each fold's test rows with the last training price beside the actual price.

    ``known`` names further columns whose value at the cutoff goes along.

    A row's folds follow from its distance to the end of the series, so rows
    outside every fold go before anything is copied. The cutoff row travels
    with its test rows and gives them its price and date.
    """
    after = F.col("n") - F.col("rn")
    first = F.greatest(F.ceil((after - horizon) / step), F.lit(0)).cast("int")
    last = F.least(F.floor(after / step), F.lit(folds - 1)).cast("int")
    inside = numbered_series(grid).withColumn("_first", first).withColumn("_last", last).filter("_first <= _last")
    placed = inside.withColumn("fold", F.explode(F.sequence("_first", "_last"))).withColumn(
        "cut", (F.col("n") - horizon - step * F.col("fold")).cast("int")
    )
    fold = Window.partitionBy("ticker", "fold").orderBy("rn")
    rows = placed.filter(F.col("cut") >= max(min_train, 1)).select(
        "ticker",
        "fold",
        "cut",
        F.first("date").over(fold).alias("cutoff_date"),
        (F.col("rn") - F.col("cut")).cast("int").alias("step"),
        "date",
        F.col("adj_close").alias("actual"),
        F.first("adj_close").over(fold).alias("forecast"),
        *(F.first(c).over(fold).alias(c) for c in known),
    )
    return rows.filter("step > 0")


def naive_forecast(grid: DataFrame) -> DataFrame:
    rows = test_rows(grid)
    return rows.select("ticker", "fold", "step", "date", "actual", "forecast")


def error_columns(actual: Column, pred: Column, prefix: str = "") -> list[Column]:
    """MAE, RMSE and MAPE (percent of actual, NULL when any actual is 0)."""
    e = actual - pred
    mape = F.when(F.count_if(actual == 0) == 0, 100 * F.avg(F.abs(safe_div(e, actual))))
    return [
        F.avg(F.abs(e)).alias(f"{prefix}mae"),
        F.sqrt(F.avg(e * e)).alias(f"{prefix}rmse"),
        mape.alias(f"{prefix}mape"),
    ]


def naive_forecast_errors(grid: DataFrame) -> DataFrame:
    rows = test_rows(grid)
    return rows.groupBy("ticker", "fold", "cutoff_date").agg(*error_columns(F.col("actual"), F.col("forecast")))


def skill(model_rmse: Column, naive_rmse: Column) -> Column:
    """1 - model RMSE / naive RMSE; NULL when the naive RMSE is 0."""
    return F.lit(1.0) - safe_div(model_rmse, naive_rmse)


def baseline_backtest(grid: DataFrame, weight: float = 0.2) -> DataFrame:
    """Drift and exponential-smoothing forecasts per fold, scored against the last-value baseline.

    ``direction_steps`` counts the steps on which forecast and actual both
    leave the cutoff's price, ``direction_hits`` those on which both leave it
    to the same side.
    """
    series = with_smoothing(with_rise(grid), {"_smoothed_rise": ("_rise", weight)})
    rows = test_rows(series, known=("_rise", "_smoothed_rise"))
    last, actual = F.col("forecast"), F.col("actual")
    drift = last + F.col("step") * F.col("_rise") / (F.col("cut") - 1)
    smoothing = last - F.col("_rise") + F.col("_smoothed_rise")
    models = F.array(*(F.struct(F.lit(n).alias("model"), f.alias("guess")) for n, f in (("drift", drift), ("smoothing", smoothing))))
    guesses = rows.select("ticker", "fold", "actual", "forecast", F.inline(models))
    side = lambda c: F.when(F.abs(c - last) > last * SAME_PRICE, F.signum(c - last)).otherwise(0)
    moved = (side(F.col("guess")) != 0) & (side(actual) != 0)
    _, rmse, mape = error_columns(actual, F.col("guess"))
    return guesses.groupBy("ticker", "fold", "model").agg(
        rmse,
        mape,
        skill(F.sqrt(F.avg((actual - F.col("guess")) ** 2)), F.sqrt(F.avg((actual - last) ** 2))).alias("skill_vs_naive"),
        F.count_if(moved).alias("direction_steps"),
        F.count_if(moved & (side(F.col("guess")) == side(actual))).alias("direction_hits"),
    )


def backtest_summary(results: DataFrame) -> DataFrame:
    """Per-ticker means of the fold scores, rounded half to even to 3 places."""
    return results.groupBy("ticker").agg(
        *[F.bround(F.avg(c), 3).alias(c) for c in ("model_rmse", "naive_rmse", "model_mape", "skill_vs_naive")]
    )


def backtest_overall(results: DataFrame) -> DataFrame:
    """Headline means over all folds; skill is the mean of fold skills."""
    return results.agg(
        F.count(F.lit(1)).alias("folds"),
        F.avg("model_mape").alias("model_mape"),
        F.avg("naive_mape").alias("naive_mape"),
        F.avg("model_rmse").alias("model_rmse"),
        F.avg("naive_rmse").alias("naive_rmse"),
        F.avg("skill_vs_naive").alias("skill"),
    )
