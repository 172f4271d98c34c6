"""Per-ticker technical features over the clean panel.

Every feature is a window over ``partitionBy(ticker).orderBy(date)``. Catalyst
evaluates all of them after one exchange; the window stages reuse that
partitioning. Moving averages of complete series are lags in the same order. Only
``ema``, which passes over missing values, runs per ticker in
``applyInPandas``. A ticker's group holds one row per session of the history,
so it is bounded regardless of how many tickers the universe has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotewise.functions.columns import (
    full_window,
    nan_to_null,
    safe_div,
    series_window,
    sqrt_trading_year,
    to_date_so_far,
    trailing,
    weekday_mon0,
)
from quotewise import models
from quotewise.models import recursions

models.ship(recursions)


def _price():
    return F.col("adj_close")


def _ret():
    return F.col("daily_return")


#: A moving average leaves out values whose weight has fallen to this share.
FORGOTTEN = 1e-40
#: Stretches of rows that one step of a moving average joins.
STRETCHES = 8

FEATURE_COLUMNS = (
    "return_lag_1",
    "return_lag_5",
    "return_lag_10",
    "ma_10",
    "ma_30",
    "dist_ma30_pct",
    "vol_30",
    "rsi_14",
    "macd",
    "macd_signal",
    "boll_pos",
    "running_peak",
    "drawdown",
    "month",
    "day_of_week",
    "target_next_return",
)


def return_lag_columns(lags=(1, 5, 10)) -> list[Column]:
    w = series_window()
    return [F.lag(_ret(), k).over(w).alias(f"return_lag_{k}") for k in lags]


def moving_average_columns() -> list[Column]:
    """Complete 10- and 30-row means of the adjusted close and its distance from the 30-row mean."""
    w = series_window()
    ma_10 = full_window(F.avg, _price(), w, 10)
    ma_30 = full_window(F.avg, _price(), w, 30)
    return [
        ma_10.alias("ma_10"),
        ma_30.alias("ma_30"),
        (safe_div(_price(), ma_30) - 1).alias("dist_ma30_pct"),
    ]


def annualized_volatility_column(n: int = 30) -> Column:
    """Sample deviation of exactly n returns, times sqrt(252)."""
    w = series_window()
    return (full_window(F.stddev_samp, _ret(), w, n) * sqrt_trading_year()).alias(f"vol_{n}")


def price_delta_column() -> Column:
    return (_price() - F.lag(_price()).over(series_window())).alias("_delta")


def rsi_column(n: int = 14) -> Column:
    """Relative strength index from simple n-row means of gains and losses.

    Needs the ``_delta`` column. NULL until n deltas exist; 100 when there are
    gains and no losses; NULL when the price did not move.
    """
    frame = trailing(series_window(), n)
    d = F.col("_delta")
    gain = F.avg(F.when(d.isNotNull(), F.greatest(d, F.lit(0.0)))).over(frame)
    loss = F.avg(F.when(d.isNotNull(), F.greatest(-d, F.lit(0.0)))).over(frame)
    full = F.count(d).over(frame) == n
    value = (
        F.when(loss > 0, F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + gain / loss))
        .when(gain > 0, F.lit(100.0))
    )
    return F.when(full, value).alias(f"rsi_{n}")


def bollinger_position_column(n: int = 20, width: float = 2.0) -> Column:
    """(P - (m - 2s)) / 4s over n rows of P = adj_close; NULL before row n and when s = 0."""
    w = series_window()
    m = full_window(F.avg, _price(), w, n)
    s = full_window(F.stddev_samp, _price(), w, n)
    return safe_div(_price() - (m - width * s), 2 * width * s).alias("boll_pos")


def drawdown_columns() -> list[Column]:
    peak = F.max(_price()).over(to_date_so_far(series_window()))
    return [peak.alias("running_peak"), (safe_div(_price(), peak) - 1).alias("drawdown")]


def calendar_label_columns() -> list[Column]:
    return [
        F.month("date").alias("month"),
        weekday_mon0("date").alias("day_of_week"),
        F.lead(_ret()).over(series_window()).alias("target_next_return"),
    ]


def rebased_column() -> Column:
    first = F.first(_price()).over(to_date_so_far(series_window()))
    return (safe_div(_price(), first) * 100).alias("rebased")


def return_lags(panel: DataFrame) -> DataFrame:
    return panel.select("ticker", "date", *return_lag_columns())


def moving_averages(panel: DataFrame) -> DataFrame:
    return panel.select("ticker", "date", *moving_average_columns())


def annualized_volatility(panel: DataFrame) -> DataFrame:
    return panel.select("ticker", "date", annualized_volatility_column())


def rsi(panel: DataFrame) -> DataFrame:
    return panel.select("ticker", "date", _price(), price_delta_column()).select(
        "ticker", "date", rsi_column()
    )


def bollinger_position(panel: DataFrame) -> DataFrame:
    return panel.select("ticker", "date", bollinger_position_column())


def drawdown(panel: DataFrame) -> DataFrame:
    return panel.select("ticker", "date", *drawdown_columns())


def calendar_label(panel: DataFrame) -> DataFrame:
    return panel.select("ticker", "date", *calendar_label_columns())


def rebased_index(panel: DataFrame) -> DataFrame:
    return panel.select("ticker", "date", rebased_column())


def with_smoothing(df: DataFrame, averages: dict[str, tuple[str, float]]) -> DataFrame:
    """Append exponential moving averages: their names with the column and the weight of each.

    The columns must start at 0 in every ticker. e_t = weight x_t + (1 - weight) e_(t-1)
    is a weighted sum of all values so far. Every step joins the sums of ``STRETCHES``
    neighbouring stretches of rows, until older values count for nothing. All steps
    are lags in date order, so the panel is not sorted again.
    """
    w = series_window()
    df = df.withColumns({name: weight * F.col(value) for name, (value, weight) in averages.items()})
    keeps = {name: 1 - weight for name, (_, weight) in averages.items()}
    rows = 1
    while keeps := {name: keep for name, keep in keeps.items() if FORGOTTEN < keep**rows < 1}:
        earlier = lambda name, keep: (keep**n * F.lag(name, n, 0.0).over(w) for n in range(rows, STRETCHES * rows, rows))
        df = df.withColumns({name: sum(earlier(name, keep), F.col(name)) for name, keep in keeps.items()})
        rows *= STRETCHES
    return df


def with_rise(df: DataFrame) -> DataFrame:
    """Append ``_rise``, the price above the ticker's first."""
    return df.withColumn("_rise", _price() - F.first(_price()).over(to_date_so_far(series_window())))


def with_macd(df: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """Append ``macd`` and ``macd_signal`` per ticker, exact from its first row."""
    weight = lambda span: 2 / (span + 1)
    lines = with_smoothing(with_rise(df), {"_fast": ("_rise", weight(fast)), "_slow": ("_rise", weight(slow))})
    lines = lines.withColumn("macd", F.col("_fast") - F.col("_slow")).drop("_rise", "_fast", "_slow")
    return with_smoothing(lines, {"macd_signal": ("macd", weight(signal))})


def macd(panel: DataFrame) -> DataFrame:
    return with_macd(panel.select("ticker", "date", "adj_close")).select(
        "ticker", "date", "macd", "macd_signal"
    )


def ema(panel: DataFrame, column: str = "adj_close", span: float = 12) -> DataFrame:
    """EMA of ``column`` per ticker; NULL inputs are skipped by the recursion."""
    src = panel.select("ticker", "date", F.col(column).cast("double").alias("_x"))
    schema = T.StructType(
        [
            T.StructField("ticker", T.StringType()),
            T.StructField("date", T.DateType()),
            T.StructField("ema", T.DoubleType()),
        ]
    )
    ema_path = recursions.ema_path

    def per_ticker(pdf):
        pdf = pdf.sort_values("date", kind="stable")
        x = pdf["_x"].to_numpy(dtype="float64", na_value=float("nan"))
        return pdf.assign(ema=ema_path(x, span))[["ticker", "date", "ema"]]

    out = src.groupBy("ticker").applyInPandas(per_ticker, schema)
    return out.withColumn("ema", nan_to_null("ema"))


def feature_table(panel: DataFrame) -> DataFrame:
    """The panel plus every model feature and the next-row return label.

    Warm-up rows are kept with NULL features; only ``target_next_return``
    looks forward.
    """
    windowed = with_macd(panel).select("*", price_delta_column()).select(
        *panel.columns,
        "macd",
        "macd_signal",
        *return_lag_columns(),
        *moving_average_columns(),
        annualized_volatility_column(),
        rsi_column(),
        bollinger_position_column(),
        *drawdown_columns(),
        *calendar_label_columns(),
    )
    return windowed.select(*panel.columns, *FEATURE_COLUMNS)
