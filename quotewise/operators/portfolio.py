"""Tail losses of single tickers, the risk of holding several together, and candidates that would lower it."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotewise.functions.columns import TRADING_DAYS_PER_YEAR, safe_div
from quotewise.session import materialize

#: Returns whose variance is no larger differ only by rounding.
STILL = 1e-28


def _simple_return() -> Column:
    return (F.exp("daily_return") - 1).alias("return")


def value_at_risk(panel: DataFrame, tail_percents: tuple[int, ...] = (5, 1)) -> DataFrame:
    """One-day value at risk and expected shortfall per ticker and tail, in percent of the previous price.

    With k the smallest number of days that makes up the tail, value at risk
    is the k-th largest loss and expected shortfall the mean of the k largest.
    """
    own = Window.partitionBy("ticker")
    losses = panel.select("ticker", (100 * (1 - F.exp("daily_return"))).alias("loss")).select(
        "ticker", "loss", F.count("loss").over(own).alias("n_days"), F.row_number().over(own.orderBy(F.desc_nulls_last("loss"))).alias("place")
    )
    tails = losses.withColumn("tail_percent", F.explode(F.array(*map(F.lit, tail_percents))))
    k = F.ceil(F.col("tail_percent") * F.col("n_days") / F.lit(100).cast("decimal(3,0)"))
    inside = tails.withColumn("k", k).filter("place <= greatest(k, 1)")
    at_risk = F.max(F.when(F.col("place") == F.col("k"), F.col("loss")))
    return inside.groupBy("ticker", F.col("tail_percent").cast("int").alias("tail_percent")).agg(
        F.max("n_days").alias("n_days"),
        at_risk.alias("value_at_risk_pct"),
        # The mean of equal losses may round to just below them.
        F.greatest(at_risk, F.avg("loss")).alias("expected_shortfall_pct"),
    )


def _holdings(panel: DataFrame, weights: dict[str, float] | None) -> dict[str, float]:
    """The weight of every ticker of the panel; a portfolio's holdings are a short list."""
    tickers = [r["ticker"] for r in panel.select("ticker").distinct().collect()]
    weights = weights if weights is not None else {t: 1 / len(tickers) for t in tickers}
    if set(weights) != set(tickers) or (weights and not math.isclose(sum(weights.values()), 1, abs_tol=1e-9)):
        raise ValueError("weights must name every ticker of the panel and sum to 1")
    return weights


def _portfolio_days(weighted: DataFrame, n_holdings: int) -> DataFrame:
    """The portfolio's return on every date on which all its holdings have one."""
    parts = F.transform(F.array_sort(F.collect_list(F.struct("ticker", (F.col("weight") * F.col("return")).alias("part")))), lambda x: x["part"])
    whole = weighted.groupBy("date").agg(F.count("return").alias("n"), F.aggregate(parts, F.lit(0.0), lambda a, b: a + b).alias("portfolio"))
    return materialize(whole.filter(F.col("n") == n_holdings).select("date", "portfolio"), "portfolio-days")


def portfolio_risk(panel: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Each holding's weight, volatility and share of the portfolio's variance.

    Only dates on which every ticker has a return count. The weights stay the
    same every day; by default all are equal.
    """
    held = materialize(panel.select("ticker", "date", _simple_return()), "holdings")
    weights = _holdings(held, weights)
    table = held.sparkSession.createDataFrame(sorted(weights.items()), "ticker string, weight double")
    weighted = held.join(table, "ticker")
    whole = _portfolio_days(weighted, len(weights))
    n_days, deviation, size = whole.agg(F.count(F.lit(1)), F.stddev_samp("portfolio"), F.sqrt(F.avg(F.col("portfolio") ** 2))).first()
    varies = deviation is not None and deviation > 1e-14 * size
    year = math.sqrt(TRADING_DAYS_PER_YEAR)
    stats = weighted.join(whole, "date").groupBy("ticker").agg(
        (F.stddev_samp("return") * year).alias("volatility"), F.covar_samp("return", "portfolio").alias("shared")
    )
    share = F.col("weight") * F.col("shared") / F.lit(deviation**2) if varies else F.lit(None).cast("double")
    return table.join(stats, "ticker", "left").select(
        "ticker",
        "weight",
        F.lit(n_days).cast("long").alias("n_days"),
        "volatility",
        F.lit(None if deviation is None else deviation * year).cast("double").alias("portfolio_volatility"),
        share.alias("risk_share"),
    )


def diversification_candidates(panel: DataFrame, watchlist: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Every ticker outside the portfolio with the weight at which it lowers the portfolio's volatility most.

    The portfolio holds the watchlist's tickers. With p its return and x the
    candidate's, variance is a parabola in the candidate's weight w:
    var(p) - 2 w cov(p, p - x) + w^2 var(p - x). Its lowest point between 0
    and 1 follows from three moments, so one pass serves all candidates.
    """
    returns = materialize(panel.select("ticker", "date", _simple_return()), "universe-returns")
    members = watchlist.select("ticker").distinct()
    held = returns.join(members, "ticker", "left_semi")
    weights = _holdings(held, weights)
    table = held.sparkSession.createDataFrame(sorted(weights.items()), "ticker string, weight double")
    days = _portfolio_days(held.join(table, "ticker"), len(weights))
    p = F.when(F.col("return").isNotNull(), F.col("portfolio"))
    moments = (
        returns.join(members, "ticker", "left_anti")
        .join(days, "date", "left")
        .select("ticker", p.alias("p"), F.when(p.isNotNull(), F.col("return")).alias("x"))
        .groupBy("ticker")
        .agg(
            F.count("p").alias("n_days"),
            F.var_samp("p").alias("own"),
            F.var_samp("x").alias("other"),
            F.covar_samp("p", F.col("p") - F.col("x")).alias("gain"),
            F.var_samp(F.col("p") - F.col("x")).alias("apart"),
        )
    )
    # A candidate that moves exactly as the portfolio does leaves only rounding.
    weight = F.when(F.col("apart") > STILL, F.greatest(F.lit(0.0), F.least(F.lit(1.0), safe_div(F.col("gain"), F.col("apart"))))).otherwise(0.0)
    w = F.col("best_weight")
    lowest = F.greatest(F.lit(0.0), F.least("own", "other", F.col("own") - 2 * w * F.col("gain") + w * w * F.col("apart")))
    enough = F.col("n_days") >= 3
    year = math.sqrt(TRADING_DAYS_PER_YEAR)
    return moments.withColumn("best_weight", F.when(enough, weight)).select(
        "ticker",
        "n_days",
        F.when(enough, F.sqrt("own") * year).alias("portfolio_volatility"),
        "best_weight",
        F.when(enough, F.sqrt(lowest) * year).alias("best_volatility"),
    )


def risk_attribution(panel: DataFrame, securities: DataFrame, benchmark: str = "XCMP") -> DataFrame:
    """Shares of each ticker's return variance that come from the market, its sector and itself.

    The market's share is what a linear fit on the benchmark explains; the
    sector's is what the fit gains when the mean return of the sector's other
    tickers joins it. Sector means come from sums per sector and date, from
    which each ticker takes its own return out.
    """
    sector = securities.groupBy("ticker").agg(F.max_by("sector", F.struct("updated_at", "security_id")).alias("sector"))
    returns = materialize(panel.select("ticker", "date", F.col("daily_return").alias("r")).join(sector, "ticker", "left"), "sector-returns")
    market = returns.filter((F.col("ticker") == benchmark) & F.col("r").isNotNull()).select("date", F.col("r").alias("m"))
    others = returns.filter(F.col("ticker") != benchmark)
    sums = others.filter("sector is not null").groupBy("sector", "date").agg(F.sum("r").alias("total"), F.count("r").alias("n"))
    peers = safe_div(F.col("total") - F.col("r"), F.col("n") - 1)
    days = others.join(market, "date", "left").join(sums, ["sector", "date"], "left").withColumn("s", peers)
    whole = F.col("r").isNotNull() & F.col("m").isNotNull() & F.col("s").isNotNull()
    y, m, s = (F.when(whole, F.col(c)) for c in ("r", "m", "s"))
    fit = days.groupBy("ticker").agg(
        F.count(y).alias("n_days"),
        F.var_pop(y).alias("yy"),
        F.var_pop(m).alias("mm"),
        F.var_pop(s).alias("ss"),
        F.covar_pop(y, m).alias("ym"),
        F.covar_pop(y, s).alias("ys"),
        F.covar_pop(m, s).alias("ms"),
    )
    # What the market leaves of the peers' variance and of their covariance with the ticker.
    slope = F.when(F.col("mm") > STILL, F.col("ms") / F.col("mm")).otherwise(0.0)
    rest = fit.withColumn("ss_left", F.col("ss") - slope * F.col("ms")).withColumn("ys_left", F.col("ys") - slope * F.col("ym"))
    explained = F.when(F.col("mm") > STILL, F.col("ym") ** 2 / (F.col("mm") * F.col("yy"))).otherwise(0.0)
    gained = F.when(F.col("ss_left") > F.greatest(F.lit(STILL), 1e-12 * F.col("ss")), F.col("ys_left") ** 2 / (F.col("ss_left") * F.col("yy"))).otherwise(0.0)
    judged = (F.col("n_days") >= 4) & (F.col("yy") > STILL)
    parts = rest.withColumn("market_part", F.when(judged, F.least(F.lit(1.0), explained)))
    parts = parts.withColumn("sector_part", F.when(judged, F.least(1 - F.col("market_part"), gained)))
    own = F.greatest(F.lit(0.0), 1 - F.col("market_part") - F.col("sector_part"))
    return parts.select("ticker", "n_days", "market_part", "sector_part", F.when(judged, own).alias("own_part"))
