"""Read-only analytical jobs over the clean panel.

Each function takes (spark, base_dir) plus its parameters and returns a
DataFrame; nothing is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.operators import backtest, calendars, cleaning, features, forecast_quality, modeling, portfolio, quality, return_model, risk
from quotewise.plans import inputs
from quotewise.session import materialize
from quotewise.sources.raw_files import newest_download
from quotewise.sources.tables import read_table


# ---- raw quote views


def read_latest_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.newest_snapshot(inputs.raw_quotes(spark, base_dir))


def select_universe(spark: SparkSession, base_dir: str, start: str = "2018-01-01") -> DataFrame:
    return cleaning.select_universe(inputs.raw_quotes(spark, base_dir), inputs.watchlist(spark, base_dir), start)


def profile_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.profile_columns(inputs.raw_quotes(spark, base_dir))


def count_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.count_duplicates(inputs.raw_quotes(spark, base_dir))


def approx_distinct_tickers(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.approx_distinct_tickers(inputs.raw_quotes(spark, base_dir))


def dataset_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = inputs.raw_quotes(spark, base_dir)
    newest = cleaning.latest_snapshot_date(raw)
    panel = cleaning.clean_panel(raw.filter(F.col("snapshot_date") == F.lit(newest)))
    return quality.dataset_summary(raw, panel, newest)


# ---- the panel and its features


def clean_prices(spark: SparkSession, base_dir: str, universe="all") -> DataFrame:
    return inputs.clean_prices(spark, base_dir, universe)


def clean_prices_strict(spark: SparkSession, base_dir: str, universe="all") -> DataFrame:
    return inputs.clean_prices(spark, base_dir, universe, strict=True)


def clean_latest_raw_file(spark: SparkSession, folder: str) -> DataFrame:
    """The clean panel of the newest dated download in ``folder``."""
    return cleaning.clean_panel(newest_download(spark, folder))


def _panel(spark, base_dir, universe="all"):
    return inputs.clean_prices(spark, base_dir, universe)


def return_lags(spark: SparkSession, base_dir: str, universe="all") -> DataFrame:
    return features.return_lags(_panel(spark, base_dir, universe))


def moving_averages(spark: SparkSession, base_dir: str, universe="all") -> DataFrame:
    return features.moving_averages(_panel(spark, base_dir, universe))


def annualized_volatility(spark: SparkSession, base_dir: str, universe="all") -> DataFrame:
    return features.annualized_volatility(_panel(spark, base_dir, universe))


def rsi(spark: SparkSession, base_dir: str, universe="all") -> DataFrame:
    return features.rsi(_panel(spark, base_dir, universe))


def macd(spark: SparkSession, base_dir: str, universe="all") -> DataFrame:
    return features.macd(_panel(spark, base_dir, universe))


def ema(spark: SparkSession, base_dir: str, column: str = "adj_close", span: float = 12, universe="all") -> DataFrame:
    return features.ema(_panel(spark, base_dir, universe), column, span)


def bollinger_position(spark: SparkSession, base_dir: str, universe="all") -> DataFrame:
    return features.bollinger_position(_panel(spark, base_dir, universe))


def drawdown(spark: SparkSession, base_dir: str, universe="all") -> DataFrame:
    return features.drawdown(_panel(spark, base_dir, universe))


def calendar_label(spark: SparkSession, base_dir: str, universe="all") -> DataFrame:
    return features.calendar_label(_panel(spark, base_dir, universe))


def rebased_index(spark: SparkSession, base_dir: str, universe="all") -> DataFrame:
    return features.rebased_index(_panel(spark, base_dir, universe))


def feature_table(spark: SparkSession, base_dir: str, universe="watchlist") -> DataFrame:
    return features.feature_table(_panel(spark, base_dir, universe))


# ---- profiling of the panel


def count_zero_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.count_zero_volume(_panel(spark, base_dir))


def ticker_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.ticker_coverage(_panel(spark, base_dir))


def describe_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.describe_prices(_panel(spark, base_dir))


def describe_prices_approx(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    return quality.describe_prices(_panel(spark, base_dir), approx_accuracy=accuracy)


def validate_prices(spark: SparkSession, base_dir: str, universe="watchlist", expected_tickers: int = 10) -> DataFrame:
    return quality.validate_prices(_panel(spark, base_dir, universe), expected_tickers)


def audit_report(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = inputs.raw_quotes(spark, base_dir)
    wl = inputs.watchlist(spark, base_dir)
    raw_watch = cleaning.in_watchlist(cleaning.newest_snapshot(raw), wl)
    return quality.audit_report(raw_watch, inputs.clean_prices(spark, base_dir, "watchlist", raw=raw))


# ---- risk and performance


def max_drawdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.max_drawdown(_panel(spark, base_dir))


def cumulative_return_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.cumulative_return_rank(_panel(spark, base_dir))


def excess_kurtosis(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.excess_kurtosis(_panel(spark, base_dir))


def return_histogram(spark: SparkSession, base_dir: str, bins: int = 100) -> DataFrame:
    return risk.return_histogram(_panel(spark, base_dir), bins)


def volatility_regime(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.volatility_regime(_panel(spark, base_dir))


def volatility_regime_approx(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    return risk.volatility_regime(_panel(spark, base_dir), approx_accuracy=accuracy)


def risk_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.risk_profile(_panel(spark, base_dir))


def benchmark_correlation(spark: SparkSession, base_dir: str, benchmark: str = "XCMP") -> DataFrame:
    return risk.correlation_with(_panel(spark, base_dir), benchmark)


def _universe_members(spark, base_dir, universe) -> DataFrame:
    """A one-column ticker frame: the watchlist, an explicit list, or a sector's securities."""
    if universe == "watchlist":
        return inputs.watchlist(spark, base_dir).select("ticker")
    if isinstance(universe, str):
        sec = read_table(spark, base_dir, "securities")
        return sec.filter(F.col("sector") == F.lit(universe)).select("ticker")
    return spark.createDataFrame([(t,) for t in universe], "ticker string")


def _universe_returns(spark: SparkSession, base_dir: str, members: DataFrame) -> DataFrame:
    """Daily returns of the universe's tickers, written once for the several passes.

    A ticker's clean rows never depend on other tickers, so the raw quotes
    are narrowed to the universe before cleaning.
    """
    snapshot = cleaning.in_watchlist(cleaning.newest_snapshot(inputs.raw_quotes(spark, base_dir)), members)
    panel = cleaning.clean_panel(snapshot).select("ticker", "date", "daily_return")
    return materialize(panel, "universe-returns")


def return_correlation(spark: SparkSession, base_dir: str, universe="watchlist") -> DataFrame:
    members = _universe_members(spark, base_dir, universe)
    return risk.return_correlation(_universe_returns(spark, base_dir, members), members)


def concentration_pairs(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    wl = inputs.watchlist(spark, base_dir)
    corr = risk.return_correlation(_universe_returns(spark, base_dir, wl.select("ticker")), wl.select("ticker"))
    return risk.concentration_pairs(corr, wl, k)


def value_and_downside(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value created and worst fall of each watchlist holding, from the gated panel.

    Returns no rows when a gate fails.
    """
    panel = materialize(_panel(spark, base_dir, "watchlist"))
    gates = quality.validate_prices(panel)
    if gates.filter(~F.col("passed")).limit(1).count() > 0:
        return risk.value_and_downside(panel.limit(0))
    return risk.value_and_downside(panel)


def rank_by_metric(spark: SparkSession, base_dir: str, metric: str = "excess_kurtosis") -> DataFrame:
    panel = _panel(spark, base_dir)
    if metric == "excess_kurtosis":
        values = risk.excess_kurtosis(panel).select("ticker", F.col("excess_kurtosis").alias("value"))
        descending = True
    elif metric == "max_drawdown_pct":
        values = risk.max_drawdown(panel).select("ticker", F.col("max_drawdown_pct").alias("value"))
        descending = False
    else:
        raise ValueError(f"unknown metric {metric!r}")
    return risk.rank_by_metric(values, descending).select("ticker", "value", "position")


def pivot_panel(spark: SparkSession, base_dir: str, value: str = "adj_close") -> DataFrame:
    tickers = [t for t, _ in inputs.watchlist_entries(spark, base_dir)]
    return risk.pivot_panel(_panel(spark, base_dir, "watchlist"), tickers, value)


def preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.preview_rows(_panel(spark, base_dir))


def slice_series(spark: SparkSession, base_dir: str, ticker: str = "KORV", start: str = "2024-01-01", end: str = "2024-03-31") -> DataFrame:
    return risk.slice_series(_panel(spark, base_dir), ticker, start, end)


def seasonal_decomposition(spark: SparkSession, base_dir: str, period: int = 252) -> DataFrame:
    return risk.seasonal_decomposition(_panel(spark, base_dir), period)


def drawdown_episodes(spark: SparkSession, base_dir: str, threshold: float = 0.2) -> DataFrame:
    return risk.drawdown_episodes(_panel(spark, base_dir), threshold)


def snapshot_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.snapshot_restatements(inputs.raw_quotes(spark, base_dir))


def value_at_risk(spark: SparkSession, base_dir: str, tail_percents: tuple[int, ...] = (5, 1)) -> DataFrame:
    return portfolio.value_at_risk(_panel(spark, base_dir), tail_percents)


def portfolio_risk(spark: SparkSession, base_dir: str, weights: dict[str, float] | None = None) -> DataFrame:
    return portfolio.portfolio_risk(_panel(spark, base_dir, "watchlist"), weights)


def diversification_candidates(spark: SparkSession, base_dir: str, weights: dict[str, float] | None = None) -> DataFrame:
    return portfolio.diversification_candidates(_panel(spark, base_dir), inputs.watchlist(spark, base_dir), weights)


def risk_attribution(spark: SparkSession, base_dir: str, benchmark: str = "XCMP") -> DataFrame:
    return portfolio.risk_attribution(_panel(spark, base_dir), read_table(spark, base_dir, "securities"), benchmark)


# ---- calendars


def trading_calendar_audit(spark: SparkSession, base_dir: str, market: str = "XEXA") -> DataFrame:
    return calendars.trading_calendar_audit(_panel(spark, base_dir), read_table(spark, base_dir, "market_holidays"), market)


def resample_business_days(spark: SparkSession, base_dir: str, universe="all") -> DataFrame:
    return calendars.resample_business_days(_panel(spark, base_dir, universe))


def future_business_days(spark: SparkSession, base_dir: str, horizon: int = 30) -> DataFrame:
    return calendars.future_business_days(calendars.last_dates(_panel(spark, base_dir)), horizon)


def future_sessions(spark: SparkSession, base_dir: str, market: str = "XEXA", horizon: int = 30) -> DataFrame:
    holidays = read_table(spark, base_dir, "market_holidays")
    return calendars.future_sessions(calendars.last_dates(_panel(spark, base_dir)), holidays, market, horizon)


# ---- models on weekday grids


def _grid(spark, base_dir, universe="all"):
    return calendars.resample_business_days(_panel(spark, base_dir, universe))


def walk_forward_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    return backtest.walk_forward_folds(_grid(spark, base_dir))


def naive_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return backtest.naive_forecast(_grid(spark, base_dir))


def naive_forecast_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    return backtest.naive_forecast_errors(_grid(spark, base_dir))


def baseline_backtest(spark: SparkSession, base_dir: str, weight: float = 0.2) -> DataFrame:
    return backtest.baseline_backtest(_grid(spark, base_dir), weight)


# ---- past forecasts


def forecast_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast_quality.forecast_scorecard(read_table(spark, base_dir, "forecast_archive"), _panel(spark, base_dir))


def forecast_interval_coverage(spark: SparkSession, base_dir: str, forecasts: DataFrame | None = None) -> DataFrame:
    """Coverage of the archived forecasts, or of ``forecasts``, such as rows of the forecast view."""
    forecasts = forecasts if forecasts is not None else read_table(spark, base_dir, "forecast_archive")
    if "forecast_date" not in forecasts.columns:
        forecasts = forecasts.withColumnRenamed("full_date", "forecast_date")
    return forecast_quality.forecast_interval_coverage(forecasts, _panel(spark, base_dir))


# ---- fitted models


def return_model_backtest(spark: SparkSession, base_dir: str, model_inputs: tuple[str, ...] = return_model.INPUTS) -> DataFrame:
    """Next-day returns predicted by a linear model over all tickers, retrained every year."""
    return return_model.yearly_backtest(features.feature_table(_panel(spark, base_dir)), model_inputs)


def fit_arima_grid(spark: SparkSession, base_dir: str, universe="all") -> DataFrame:
    return modeling.fit_arima_grid(_grid(spark, base_dir, universe))


def select_arima_order(spark: SparkSession, base_dir: str, universe="all") -> DataFrame:
    return modeling.select_arima_order(modeling.fit_arima_grid(_grid(spark, base_dir, universe)))


def adf_test(spark: SparkSession, base_dir: str) -> DataFrame:
    return modeling.adf_test(_panel(spark, base_dir))


def stationarity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return modeling.stationarity_summary(modeling.adf_test(_panel(spark, base_dir)))
