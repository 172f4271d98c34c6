"""Risk and performance measures over the clean panel.

Per-ticker statistics are grouped aggregates; the panel is first hashed by
ticker for its windows and the aggregates reuse that partitioning. A ticker's
group is bounded by the sessions of the history. Statistics across tickers
(ranks, top pairs) use distributed positions or top-k plans, never a window
without a partition.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotewise.functions.columns import nan_to_null, safe_div, series_window, to_date_so_far
from quotewise.functions.ranking import positions, rank_desc
from quotewise.operators import features
from quotewise.session import materialize


def _price():
    return F.col("adj_close")


def _ret():
    return F.col("daily_return")


#: Tickers per block of the pair correlation; a task holds the returns of two blocks.
PAIR_BLOCK = 256


def cumulative_return_pct(panel: DataFrame) -> DataFrame:
    """Final rebased index minus 100: last P / first P x 100 - 100 per ticker (P = adj_close)."""
    per = panel.groupBy("ticker").agg(
        F.min_by(_price(), "date").alias("_first"), F.max_by(_price(), "date").alias("_last")
    )
    return per.select("ticker", (safe_div(F.col("_last"), F.col("_first")) * 100 - 100).alias("cumulative_return_pct"))


def cumulative_return_rank(panel: DataFrame) -> DataFrame:
    ranked = rank_desc(cumulative_return_pct(panel), "cumulative_return_pct", "ticker")
    return ranked.select("ticker", "cumulative_return_pct", F.col("rank").cast("int").alias("rank"))


def max_drawdown(panel: DataFrame) -> DataFrame:
    """Lowest drawdown per ticker in percent, rounded half to even to 1 place."""
    dd = features.drawdown(panel)
    return dd.groupBy("ticker").agg(F.bround(F.min("drawdown") * 100, 1).alias("max_drawdown_pct"))


def value_and_downside(panel: DataFrame) -> DataFrame:
    """One row per ticker: cumulative return, its rank and the maximum drawdown."""
    ranked = cumulative_return_rank(panel)
    return ranked.join(max_drawdown(panel), "ticker").select(
        "ticker", "cumulative_return_pct", "max_drawdown_pct", "rank"
    )


def excess_kurtosis_column(x: Column) -> Column:
    """Bias-corrected excess kurtosis; NULL below 4 values, 0 for a constant series.

    Spark's kurtosis is the population value g = m4 / m2^2 - 3; the sample
    correction is ((n + 1) g + 6)(n - 1) / ((n - 2)(n - 3)).
    """
    n = F.count(x)
    g = F.kurtosis(x)
    corrected = ((n + 1) * g + 6) * (n - 1) / ((n - 2) * (n - 3))
    return F.when(n < 4, F.lit(None).cast("double")).when(F.var_pop(x) == 0, F.lit(0.0)).otherwise(corrected)


def excess_kurtosis(panel: DataFrame) -> DataFrame:
    return panel.groupBy("ticker").agg(
        F.count(_ret()).alias("n"), excess_kurtosis_column(_ret()).alias("excess_kurtosis")
    )


def return_histogram(panel: DataFrame, bins: int = 100) -> DataFrame:
    """Counts of each ticker's returns in equal-width bins from min to max.

    A value's bin follows the stated edges exactly: bin_lower <= x < bin_upper,
    with the maximum in the last bin. Rows are counted by bin; a map of the
    filled bins per ticker then gives the empty ones their zero.
    """
    rets = panel.select("ticker", _ret().alias("x")).filter(F.col("x").isNotNull())
    whole = Window.partitionBy("ticker")
    lo0, hi0 = F.min("x").over(whole), F.max("x").over(whole)
    edges = rets.select(
        "ticker",
        "x",
        F.when(lo0 == hi0, lo0 - 0.5).otherwise(lo0).alias("lo"),
        F.when(lo0 == hi0, hi0 + 0.5).otherwise(hi0).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    lo, w, x = F.col("lo"), F.col("w"), F.col("x")
    guess = F.floor((x - lo) / w).cast("int") + 1

    def lower(b):
        return lo + (b - 1) * w

    def upper(b):
        return lo + b * w

    adjusted = F.when(x < lower(guess), guess - 1).when(x >= upper(guess), guess + 1).otherwise(guess)
    binned = edges.withColumn("bin", F.least(F.greatest(adjusted, F.lit(1)), F.lit(bins)))
    counts = binned.groupBy("ticker", "lo", "w", "bin").agg(F.count(F.lit(1)).alias("count"))
    held = counts.groupBy("ticker", "lo", "w").agg(F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("held"))
    b = F.col("bin")
    return held.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins)))).select(
        "ticker",
        "bin",
        lower(b).alias("bin_lower"),
        upper(b).alias("bin_upper"),
        F.coalesce(F.try_element_at("held", b), F.lit(0)).cast("long").alias("count"),
    )


def _corr(n: Column, sxy: Column, sxx: Column, syy: Column) -> Column:
    r = safe_div(sxy, F.sqrt(sxx * syy))
    return F.when((n >= 2) & r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def correlation_with(panel: DataFrame, benchmark: str = "XCMP") -> DataFrame:
    """Correlation of every other ticker's returns with one benchmark's returns.

    The benchmark has at most one row per date, so adaptive execution can
    broadcast it and spare the panel a shuffle.
    """
    rets = panel.select("ticker", "date", _ret().alias("x"))
    bench = rets.filter((F.col("ticker") == F.lit(benchmark)) & F.col("x").isNotNull()).select("date", F.col("x").alias("y"))
    others = rets.filter(F.col("ticker") != F.lit(benchmark)).join(bench, "date", "left")
    stats = others.groupBy("ticker").agg(
        F.count_if(F.col("x").isNotNull() & F.col("y").isNotNull()).alias("n_dates"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
    )
    return stats.select("ticker", "n_dates", _corr(F.col("n_dates"), F.col("sxy"), F.col("sxx"), F.col("syy")).alias("correlation"))


def _block_correlations(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """Correlations of every ticker of one block with every ticker of another, over shared dates."""
    dates = pd.Index(pd.unique(pd.concat([left["date"], right["date"]])))

    def matrix(rows):
        tickers = pd.Index(rows["ticker"].unique())
        x = np.full((len(dates), len(tickers)), np.nan)
        x[dates.get_indexer(rows["date"]), tickers.get_indexer(rows["ticker"])] = rows["x"].to_numpy(dtype="float64", na_value=np.nan)
        seen = ~np.isnan(x)
        centre = np.where(seen, x, 0.0).sum(axis=0) / np.maximum(1, seen.sum(axis=0))
        return tickers, seen.astype("float64"), np.where(seen, x - centre, 0.0)

    (a, ma, za), (b, mb, zb) = matrix(left), matrix(right)
    n = ma.T @ mb
    shared = np.maximum(n, 1)
    sa, sb, saa, sbb = za.T @ mb, ma.T @ zb, (za * za).T @ mb, ma.T @ (zb * zb)
    sxx, syy, sxy = saa - sa * sa / shared, sbb - sb * sb / shared, za.T @ zb - sa * sb / shared
    # A side that is constant over the shared dates leaves only rounding.
    varied = (n >= 2) & (sxx > 1e-13 * saa) & (syy > 1e-13 * sbb)
    r = np.full(n.shape, np.nan)
    np.divide(sxy, np.sqrt(np.where(varied, sxx * syy, 1.0)), out=r, where=varied)
    return pd.DataFrame(
        {
            "ticker_a": np.repeat(a.to_numpy(), len(b)),
            "ticker_b": np.tile(b.to_numpy(), len(a)),
            "n_dates": n.ravel().astype("int64"),
            "correlation": np.clip(r, -1, 1).ravel(),
        }
    )


def return_correlation(panel: DataFrame, universe: DataFrame, block: int = PAIR_BLOCK) -> DataFrame:
    """Pearson correlation of returns for each ordered pair of universe tickers.

    ``universe`` is a one-column DataFrame of tickers (a watchlist, a list or
    a sector's members). Correlation is over the dates both have a return;
    NULL with fewer than two such dates or a constant side.

    Tickers are cut into blocks, and each pair of blocks is one task-sized
    group: its rows are bounded by two blocks of tickers times the calendar,
    whatever the universe's size.
    """
    rets = panel.join(universe.select("ticker").distinct(), "ticker", "left_semi").select("ticker", "date", _ret().alias("x"))
    blocks = positions(rets.select("ticker").distinct(), [F.asc("ticker")], "n")
    blocks = materialize(blocks.select("ticker", F.floor((F.col("n") - 1) / block).alias("own")), "ticker-blocks")
    last = blocks.agg(F.max("own")).first()[0] or 0
    rows = rets.join(blocks.withColumnRenamed("own", "side"), "ticker").withColumn("with", F.explode(F.sequence(F.lit(0), F.lit(last))))
    rows = rows.select("ticker", "date", "x", "side", F.least("side", "with").alias("own"), F.greatest("side", "with").alias("other"))

    def correlate(rows: pd.DataFrame) -> pd.DataFrame:
        own, other = rows["own"].iloc[0], rows["other"].iloc[0]
        left = rows[rows["side"] == own]
        pairs = _block_correlations(left, left if own == other else rows[rows["side"] == other])
        if own != other:
            mirrored = pairs.rename(columns={"ticker_a": "ticker_b", "ticker_b": "ticker_a"})
            pairs = pd.concat([pairs, mirrored[pairs.columns]])
        return pairs[pairs["ticker_a"] != pairs["ticker_b"]]

    out = rows.groupBy("own", "other").applyInPandas(correlate, "ticker_a string, ticker_b string, n_dates bigint, correlation double")
    return out.withColumn("correlation", nan_to_null("correlation"))


def concentration_pairs(correlations: DataFrame, sectors: DataFrame, k: int = 3) -> DataFrame:
    """Top-k correlated unordered pairs within the same sector and across sectors.

    Each scope is a distributed top-k (per-partition top k, then a merge of
    at most k rows per partition).
    """
    s = sectors.select("ticker", "sector")
    pairs = (
        correlations.filter((F.col("ticker_a") < F.col("ticker_b")) & F.col("correlation").isNotNull())
        .join(s.select(F.col("ticker").alias("ticker_a"), F.col("sector").alias("sector_a")), "ticker_a")
        .join(s.select(F.col("ticker").alias("ticker_b"), F.col("sector").alias("sector_b")), "ticker_b")
        .withColumn("scope", F.when(F.col("sector_a") == F.col("sector_b"), "within").otherwise("across"))
    )
    order = [F.col("correlation").desc(), F.col("ticker_a").asc(), F.col("ticker_b").asc()]
    parts = []
    for scope in ("within", "across"):
        top = pairs.filter(F.col("scope") == scope).orderBy(*order).limit(k)
        parts.append(top.withColumn("rank", F.row_number().over(Window.partitionBy("scope").orderBy(*order))))
    out = parts[0].unionByName(parts[1])
    return out.select(
        "scope", F.col("rank").cast("int"), "ticker_a", "ticker_b", "sector_a", "sector_b", "correlation"
    )


def volatility_regime(panel: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """Latest annualised volatility against the median of the ticker's history.

    The exact median buffers one ticker's values (bounded by its sessions);
    ``approx_accuracy`` switches to a quantile sketch with rank error
    1 / accuracy for very long histories.
    """
    vol = features.annualized_volatility(panel)
    v = F.col("vol_30")
    median = F.median(v) if approx_accuracy is None else F.percentile_approx(v, 0.5, approx_accuracy)
    per = vol.groupBy("ticker").agg(F.max_by(v, "date").alias("latest_vol"), median.alias("median_vol"))
    return per.select(
        "ticker",
        "latest_vol",
        F.col("median_vol").cast("double").alias("median_vol"),
        (F.col("latest_vol") > F.col("median_vol")).alias("above_median"),
    )


def risk_profile(panel: DataFrame) -> DataFrame:
    """One row per ticker: coverage, total return, drawdown, volatility and tails.

    All measures come from one windowed pass and one grouped aggregate on the
    same ticker partitioning.
    """
    w = series_window()
    rows = panel.select(
        "ticker",
        "date",
        _price(),
        _ret(),
        features.annualized_volatility_column(),
        (safe_div(_price(), F.max(_price()).over(w.rowsBetween(Window.unboundedPreceding, 0))) - 1).alias("dd"),
    )
    per = rows.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        (safe_div(F.max_by(_price(), "date"), F.min_by(_price(), "date")) * 100 - 100).alias("cumulative_return_pct"),
        F.bround(F.min("dd") * 100, 1).alias("max_drawdown_pct"),
        F.max_by("vol_30", "date").alias("latest_vol"),
        excess_kurtosis_column(_ret()).alias("excess_kurtosis"),
        F.max(F.abs(_ret())).alias("max_abs_return"),
    )
    return per


def rank_by_metric(metric: DataFrame, descending: bool) -> DataFrame:
    """Positions 1, 2, ... by ``value``; NULLs last; equal values by ticker."""
    v = F.col("value")
    order = [v.desc_nulls_last() if descending else v.asc_nulls_last(), F.col("ticker").asc()]
    ordered = positions(metric.select("ticker", "value"), order, "position")
    return ordered.withColumn("position", F.col("position").cast("int"))


def pivot_panel(panel: DataFrame, tickers: list[str], value: str = "adj_close") -> DataFrame:
    """Date-by-ticker matrix of one panel column, one column per listed ticker."""
    wide = panel.filter(F.col("ticker").isin(tickers)).groupBy("date").pivot("ticker", tickers).agg(F.first(value))
    return wide.select("date", *[F.col(f"`{t}`").cast("double").alias(t) for t in tickers])


def preview_rows(panel: DataFrame, n: int = 5) -> DataFrame:
    """First and last n panel rows in (ticker, date) order, each a top-k plan."""
    asc = [F.col("ticker").asc(), F.col("date").asc()]
    desc = [F.col("ticker").desc(), F.col("date").desc()]
    head = panel.orderBy(*asc).limit(n).withColumn("part", F.lit("head"))
    tail = panel.orderBy(*desc).limit(n).withColumn("part", F.lit("tail"))
    both = head.unionByName(tail)
    numbered = both.withColumn("n", F.row_number().over(Window.partitionBy("part").orderBy(*asc)).cast("int"))
    return numbered.select("part", "n", *panel.columns)


def slice_series(panel: DataFrame, ticker: str, start: str, end: str, columns=("close", "adj_close")) -> DataFrame:
    """One ticker's chosen columns over an inclusive date range."""
    rows = panel.filter((F.col("ticker") == F.lit(ticker)) & F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return rows.select("date", *columns)


def seasonal_decomposition(panel: DataFrame, period: int = 252) -> DataFrame:
    """Classical multiplicative decomposition with a centred trend of ``period`` rows.

    trend is the mean of the two ``period``-row means around each row; the
    seasonal factor of a phase is the mean of observed / trend over its rows,
    normalised so the factors average 1. Series shorter than two periods or
    with a non-positive price give no rows. Uses future rows: not a feature.
    """
    half = period // 2
    w = series_window()
    whole = Window.partitionBy("ticker")
    base = panel.select("ticker", "date", _price().alias("observed")).withColumn("t", F.row_number().over(w) - 1)
    base = base.withColumn("_n", F.count(F.lit(1)).over(whole)).withColumn(
        "_bad", F.sum(F.when(F.col("observed") <= 0, 1).otherwise(0)).over(whole)
    )
    eligible = base.filter((F.col("_n") >= 2 * period) & (F.col("_bad") == 0))
    x = F.col("observed")
    # Both centred means are differences of one running sum, read at fixed
    # offsets: linear in the series length instead of one frame per row.
    running = eligible.withColumn("_cs", F.sum(x).over(to_date_so_far(w)))
    cs = F.col("_cs")
    before = period - half + 1
    m1 = (F.lead(cs, period - half - 1).over(w) - F.coalesce(F.lag(cs, half + 1).over(w), F.lit(0.0))) / period
    m2 = (F.lead(cs, half).over(w) - F.coalesce(F.lag(cs, before - 1).over(w), F.lit(0.0))) / period
    inside = (F.col("t") >= half) & (F.col("t") <= F.col("_n") - 1 - half)
    trended = running.withColumn("trend", F.when(inside, (m1 + m2) / 2)).withColumn("phase", F.col("t") % period)
    phase_mean = F.avg(safe_div(x, F.col("trend"))).over(Window.partitionBy("ticker", "phase"))
    with_phase = trended.withColumn("_pm", phase_mean)
    norm = F.avg(F.when(F.col("t") < period, F.col("_pm"))).over(whole)
    seasonal = with_phase.withColumn("seasonal", F.col("_pm") / norm)
    return seasonal.select(
        "ticker",
        "date",
        "observed",
        "trend",
        "seasonal",
        safe_div(x, F.col("trend") * F.col("seasonal")).alias("resid"),
    )


def drawdown_episodes(panel: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Falls from a running peak deeper than ``threshold``, with peak, trough and recovery.

    An episode runs from a row at its running peak to the row before the
    next new peak. Rows are numbered into episodes by a running count of
    peak rows, so each episode is one group of one ticker; the recovery
    date is the first row of the following episode. Episodes still open at
    the end of the series have no recovery date.
    """
    w = series_window()
    p = _price()
    peak = F.max(p).over(to_date_so_far(w))
    marked = panel.select("ticker", "date", p.alias("price"), peak.alias("peak")).withColumn(
        "_new_peak", (F.col("price") >= F.col("peak")).cast("int")
    )
    numbered = marked.withColumn("episode", F.sum("_new_peak").over(to_date_so_far(w))).withColumn(
        "dd", safe_div(F.col("price"), F.col("peak")) - 1
    )
    per = numbered.groupBy("ticker", "episode").agg(
        F.min("date").alias("peak_date"),
        F.min_by("price", "date").alias("peak_price"),
        F.min_by(F.struct("date", "price"), F.struct("dd", "date")).alias("_trough"),
        F.min("dd").alias("depth"),
        F.count(F.lit(1)).alias("rows"),
    )
    ordered = Window.partitionBy("ticker").orderBy("episode")
    with_recovery = per.withColumn("recovery_date", F.lead("peak_date").over(ordered))
    # A fall of exactly the threshold counts, whatever the rounding of the division.
    deep = with_recovery.filter(F.col("depth") <= -threshold + 1e-12)
    return deep.select(
        "ticker",
        "peak_date",
        "peak_price",
        F.col("_trough.date").alias("trough_date"),
        F.col("_trough.price").alias("trough_price"),
        F.bround(F.col("depth") * 100, 2).alias("max_drawdown_pct"),
        "recovery_date",
        F.col("rows").cast("long").alias("rows"),
    )
