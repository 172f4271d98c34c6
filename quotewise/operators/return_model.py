"""A linear model of the next day's return over all tickers, judged year by year.

Least squares needs only sums of products, so one aggregation per calendar
year serves every training set: the model of a year is solved from the sums of
all earlier years. Those sums form one short row per year, whatever the
number of tickers.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.functions.columns import series_window
from quotewise.session import materialize

INPUTS = ("daily_return", "return_lag_1", "return_lag_5", "return_lag_10", "dist_ma30_pct", "vol_30", "rsi_14", "boll_pos", "drawdown")
TARGET = "target_next_return"


def least_squares(products: np.ndarray) -> np.ndarray:
    """Intercept and slopes from the summed products of (1, inputs, target) with themselves.

    The products are centred and scaled first, so inputs of any unit count
    alike; an input that never varies, or follows from others, does no harm.
    """
    mean = products[0] / products[0, 0]
    centred = products / products[0, 0] - np.outer(mean, mean)
    size = np.sqrt(np.maximum(np.diag(centred), 0))
    varies = size > 1e-7 * np.sqrt(np.diag(products) / products[0, 0])
    scale = np.where(varies, size, 1.0)[1:-1]
    inputs = centred[1:-1, 1:-1] / np.outer(scale, scale) * np.outer(varies[1:-1], varies[1:-1])
    slopes = np.linalg.pinv(inputs, rcond=1e-10, hermitian=True) @ (centred[1:-1, -1] / scale * varies[1:-1]) / scale
    return np.concatenate([[mean[-1] - slopes @ mean[1:-1]], slopes])


def yearly_models(rows: DataFrame, inputs: tuple[str, ...]) -> list[tuple[int, list[float]]]:
    """(year, intercept and slopes) trained on the rows of all earlier years."""
    columns = [F.lit(1.0), *map(F.col, inputs), F.col(TARGET)]
    upper = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    sums = rows.groupBy("test_year").agg(*(F.sum(columns[i] * columns[j]).alias(f"p{i}_{j}") for i, j in upper))
    earlier, models = np.zeros((len(columns), len(columns))), []
    for year, *values in sorted(map(tuple, sums.collect())):
        if earlier[0, 0]:
            models.append((year, least_squares(earlier).tolist()))
        for (i, j), value in zip(upper, values):
            earlier[i, j] += value
            earlier[j, i] = earlier[i, j]
    return models


def yearly_backtest(features: DataFrame, inputs: tuple[str, ...] = INPUTS) -> DataFrame:
    """Errors per ticker and year of the model and of an unchanged price.

    A row belongs to the year of its ticker's next row, whose return it
    predicts. Rows with a missing input or target don't count; the first year
    has no model.
    """
    dated = features.withColumn("test_year", F.year(F.lead("date").over(series_window())))
    whole = dated.select("ticker", "test_year", *dict.fromkeys(inputs), TARGET).dropna(subset=["test_year", *inputs, TARGET])
    rows = materialize(whole, "model-rows")
    models = rows.sparkSession.createDataFrame(yearly_models(rows, inputs), "test_year int, model array<double>")
    prediction = F.get("model", F.lit(0))
    for i, name in enumerate(inputs, start=1):
        prediction = prediction + F.get("model", F.lit(i)) * F.col(name)
    rmse = lambda error: F.sqrt(F.avg(error * error))
    return rows.join(F.broadcast(models), "test_year").groupBy("ticker", "test_year").agg(
        F.count(F.lit(1)).alias("n_days"),
        rmse(F.col(TARGET) - prediction).alias("model_rmse"),
        rmse(F.col(TARGET)).alias("naive_rmse"),
    )
