"""Star schema: ticker and date dimensions, the price fact, views and constraints.

Dimensions are small (one row per tracked ticker, one per calendar day) and
are joined by broadcast; the fact side is never shuffled for a dimension
join. Views are plain DataFrames that callers may also register for SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotewise.functions.columns import date_key, to_date_so_far
from quotewise.functions.ranking import positions
from quotewise.sources.tables import PANEL_PRICES

PRICE = T.DecimalType(12, 4)
RETURN = T.DecimalType(10, 6)

DIM_TICKER = T.StructType(
    [
        T.StructField("ticker_key", T.IntegerType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("industry", T.StringType()),
    ]
)

# Column length limits of the warehouse tables (characters).
TICKER_MAX = 10
COMPANY_NAME_MAX = 100
SECTOR_MAX = 50
INDUSTRY_MAX = 80
MODEL_NAME_MAX = 50


def dim_ticker_from_watchlist(watchlist: DataFrame) -> DataFrame:
    """Ticker keys follow watchlist order; industry is not known."""
    return watchlist.select(
        F.col("list_position").cast("int").alias("ticker_key"),
        "ticker",
        "company_name",
        "sector",
        F.lit(None).cast("string").alias("industry"),
    )


def seed_dim_ticker(current: DataFrame | None, watchlist: DataFrame) -> tuple[DataFrame, bool]:
    """The dimension after seeding: (rows, whether new rows must be written).

    Seeds only an empty dimension; a filled one is returned unchanged, so new
    watchlist tickers are not added (not an upsert).
    """
    if current is not None and not current.isEmpty():
        return current, False
    return dim_ticker_from_watchlist(watchlist), True


def extend_dim_ticker(dim_ticker: DataFrame, securities: DataFrame) -> DataFrame:
    """The dimension with every further security added under new keys.

    Existing rows stay as they are. New tickers are numbered on from the
    greatest key in code-point order. Of a ticker's repeated securities the
    latest updated one counts. Names too long for their column are cut;
    tickers too long for theirs stay out.
    """
    fits = securities.filter(F.col("ticker").isNotNull() & (F.char_length("ticker") <= TICKER_MAX))
    cut = [F.substring(c, 1, n).alias(c) for c, n in (("company_name", COMPANY_NAME_MAX), ("sector", SECTOR_MAX), ("industry", INDUSTRY_MAX))]
    newest = fits.groupBy("ticker").agg(F.max_by(F.struct(*cut), F.struct("updated_at", "security_id")).alias("s"))
    added = positions(newest.join(dim_ticker, "ticker", "left_anti").select("ticker", "s.*"), [F.asc("ticker")], "n")
    top = dim_ticker.agg(F.max("ticker_key")).first()[0] or 0
    return dim_ticker.unionByName(added.select((F.col("n") + top).cast("int").alias("ticker_key"), "ticker", "company_name", "sector", "industry"))


def suspect_tickers(panel: DataFrame, dim_ticker: DataFrame, first: str, last: str, max_return: float = 0.5) -> DataFrame:
    """Tickers that the price fact can't take, with their reasons and number of rows.

    ``first`` and ``last`` are the ends of the date dimension.
    """
    misfit = F.lit(False)
    for c in PANEL_PRICES:
        misfit = misfit | (F.col(c).isNotNull() & F.col(c).try_cast(PRICE).isNull())
    faults = {
        "price not above zero": ~(F.col("adj_close") > 0),
        "return too large": F.abs("daily_return") >= max_return,
        "price too large": misfit,
        "date outside the calendar": ~F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date")),
    }
    found = [F.when(F.count_if(fault) > 0, F.lit(reason)) for reason, fault in faults.items()]
    per_ticker = panel.groupBy("ticker").agg(F.count(F.lit(1)).alias("rows"), F.array(*found).alias("found"))
    known = per_ticker.join(dim_ticker.select("ticker", "ticker_key"), "ticker", "left")
    unknown = F.when(F.col("ticker_key").isNull(), F.lit("not in the ticker dimension"))
    reasons = known.select("ticker", "rows", F.array_compact(F.concat(F.array(unknown), "found")).alias("reasons"))
    return reasons.filter(F.size("reasons") > 0)


def attach_surrogate_keys(panel: DataFrame, dim_ticker: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(keyed rows, dropped rows per ticker) for a panel and the ticker dimension.

    Rows whose ticker is not in the dimension are dropped, not failed; the
    second frame reports them.
    """
    dim = dim_ticker.select("ticker", "ticker_key")
    keyed = panel.join(dim, "ticker").select(
        date_key("date").alias("date_key"), "ticker_key", *PANEL_PRICES, "volume", "daily_return"
    )
    dropped = panel.join(dim, "ticker", "left_anti").groupBy("ticker").agg(F.count(F.lit(1)).alias("dropped_rows"))
    return keyed, dropped


def fact_daily_prices(keyed: DataFrame) -> DataFrame:
    """Warehouse precision: prices DECIMAL(12,4), returns DECIMAL(10,6), half away from zero."""
    return keyed.select(
        "date_key",
        "ticker_key",
        *[F.col(c).cast(PRICE).alias(c) for c in PANEL_PRICES],
        F.col("volume").cast("long"),
        F.col("daily_return").cast(RETURN).alias("daily_return"),
    )


def flag_trading_days(dim_date: DataFrame, fact: DataFrame) -> DataFrame:
    """is_trading_day = previous flag OR any fact row on that date; never cleared."""
    traded = fact.select("date_key").distinct().withColumn("_traded", F.lit(True))
    joined = dim_date.join(traded, "date_key", "left")
    return joined.select(
        *[
            (F.col("is_trading_day") | F.coalesce(F.col("_traded"), F.lit(False))).alias("is_trading_day")
            if c == "is_trading_day"
            else F.col(c)
            for c in dim_date.columns
        ]
    )


def vw_prices(fact: DataFrame, dim_date: DataFrame, dim_ticker: DataFrame) -> DataFrame:
    d = dim_date.select("date_key", "full_date", "year", "month_name", "quarter")
    t = dim_ticker.select("ticker_key", "ticker", "company_name", "sector")
    joined = fact.join(d, "date_key").join(t, "ticker_key")
    return joined.select(
        "full_date",
        "year",
        "month_name",
        "quarter",
        "ticker",
        "company_name",
        "sector",
        *PANEL_PRICES,
        "volume",
        "daily_return",
    )


def vw_price_analytics(prices_view: DataFrame, window: int = 30) -> DataFrame:
    """Previous close, partial moving mean and deviation, and running peak on warehouse values."""
    w = Window.partitionBy("ticker").orderBy("full_date")
    frame = w.rowsBetween(-(window - 1), 0)
    p, r = F.col("adj_close"), F.col("daily_return")
    return prices_view.select(
        "full_date",
        "ticker",
        "sector",
        p,
        r,
        F.lag(p).over(w).alias("prev_close"),
        F.avg(p).over(frame).cast("double").alias("ma_30"),
        F.stddev_samp(r).over(frame).cast("double").alias("vol_30"),
        F.max(p).over(to_date_so_far(w)).alias("running_peak"),
    )


def vw_forecasts(forecasts: DataFrame, dim_date: DataFrame, dim_ticker: DataFrame) -> DataFrame:
    d = dim_date.select("date_key", "full_date")
    t = dim_ticker.select("ticker_key", "ticker")
    joined = forecasts.join(d, "date_key").join(t, "ticker_key")
    return joined.select(
        "full_date", "ticker", "model_name", "forecast_value", "lower_bound", "upper_bound", "run_date"
    )


def _surplus(df: DataFrame, key: str) -> DataFrame:
    per = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
    return per.agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("long").alias("v"))


def _too_long(c: str, limit: int):
    return F.count_if(F.char_length(c) > limit)


def check_constraints(candidates_ticker: DataFrame, candidates_forecast: DataFrame, dim_date: DataFrame, ticker_keys: DataFrame) -> DataFrame:
    """Violations of key, not-null, length and reference rules: (table_name, rule, violations).

    NULLs break no length or reference rule, as in SQL.
    """
    t = candidates_ticker
    t_rules = t.agg(
        F.count_if(F.col("ticker").isNull()).alias("ticker_not_null"),
        _too_long("ticker", TICKER_MAX).alias("ticker_length"),
        _too_long("company_name", COMPANY_NAME_MAX).alias("company_name_length"),
        _too_long("sector", SECTOR_MAX).alias("sector_length"),
        _too_long("industry", INDUSTRY_MAX).alias("industry_length"),
    )
    f = candidates_forecast
    f_rules = f.agg(
        F.count_if(
            F.col("date_key").isNull() | F.col("ticker_key").isNull() | F.col("model_name").isNull() | F.col("run_date").isNull()
        ).alias("not_null"),
        _too_long("model_name", MODEL_NAME_MAX).alias("model_name_length"),
    )
    dates = dim_date.select("date_key").distinct()
    keys = ticker_keys.select(F.col("ticker_key").cast("int")).distinct()
    bad_date = f.filter(F.col("date_key").isNotNull()).join(dates, "date_key", "left_anti").agg(F.count(F.lit(1)).alias("v"))
    bad_ticker = f.filter(F.col("ticker_key").isNotNull()).join(keys, "ticker_key", "left_anti").agg(F.count(F.lit(1)).alias("v"))

    def rows(df: DataFrame, table: str, names: list[str]) -> DataFrame:
        return df.select(
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(table).alias("table_name"), F.lit(n).alias("rule"), F.col(n).cast("long").alias("violations"))
                        for n in names
                    ]
                )
            )
        )

    def one(df: DataFrame, table: str, rule: str) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col("v").cast("long").alias("violations"))

    parts = [
        rows(t_rules, "dim_ticker", ["ticker_not_null"]),
        one(_surplus(t, "ticker"), "dim_ticker", "ticker_unique"),
        rows(t_rules, "dim_ticker", ["ticker_length", "company_name_length", "sector_length", "industry_length"]),
        one(_surplus(f, "forecast_id"), "fact_forecasts", "forecast_id_unique"),
        rows(f_rules, "fact_forecasts", ["not_null", "model_name_length"]),
        one(bad_date, "fact_forecasts", "date_key_reference"),
        one(bad_ticker, "fact_forecasts", "ticker_key_reference"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dimension_violations(dim_ticker: DataFrame) -> DataFrame:
    """Key, not-null and length violations of ticker-dimension rows, by rule."""
    rules = dim_ticker.agg(
        (F.count(F.lit(1)) - F.count_distinct("ticker_key")).alias("ticker_key"),
        (F.count("ticker") - F.count_distinct("ticker")).alias("ticker_unique"),
        F.count_if(F.col("ticker").isNull()).alias("ticker_not_null"),
        _too_long("ticker", TICKER_MAX).alias("ticker_length"),
        _too_long("company_name", COMPANY_NAME_MAX).alias("company_name_length"),
        _too_long("sector", SECTOR_MAX).alias("sector_length"),
        _too_long("industry", INDUSTRY_MAX).alias("industry_length"),
    )
    return rules.unpivot([], rules.columns, "rule", "v")


def fact_violations(fact: DataFrame, dim_date: DataFrame, dim_ticker: DataFrame) -> DataFrame:
    """Key, not-null and reference violations of price-fact rows, by rule."""
    per_key = fact.groupBy("date_key", "ticker_key").agg(F.count(F.lit(1)).alias("_c"))
    dup = per_key.agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).alias("v")).select(F.lit("primary_key").alias("rule"), "v")
    nulls = fact.agg(
        F.count_if(F.col("date_key").isNull() | F.col("ticker_key").isNull() | F.col("adj_close").isNull()).alias("v")
    ).select(F.lit("not_null").alias("rule"), "v")
    dates = dim_date.select("date_key")
    keys = dim_ticker.select("ticker_key")
    bad_date = fact.join(dates, "date_key", "left_anti").agg(F.count(F.lit(1)).alias("v")).select(F.lit("date_key_reference").alias("rule"), "v")
    bad_key = fact.join(keys, "ticker_key", "left_anti").agg(F.count(F.lit(1)).alias("v")).select(F.lit("ticker_key_reference").alias("rule"), "v")
    return dup.unionByName(nulls).unionByName(bad_date).unionByName(bad_key)


def replace_model_rows(store: DataFrame, new_rows: DataFrame, model: str) -> DataFrame:
    """The store with every row of ``model`` (exact name) replaced by ``new_rows``.

    New rows get forecast ids above every id in the store, from their ticker
    key and step, so ids stay unique without a global numbering pass.
    """
    kept = store.filter(F.col("model_name").isNull() | (F.col("model_name") != F.lit(model)))
    # Two scalars (the largest id and the horizon) resolved once on the Spark driver.
    top = store.agg(F.max("forecast_id")).first()[0] or 0
    horizon = new_rows.agg(F.max("step")).first()[0] or 0
    fresh = new_rows.select(
        (F.lit(top) + (F.col("ticker_key") - 1) * F.lit(horizon) + F.col("step")).cast("long").alias("forecast_id"),
        F.col("date_key").cast("int"),
        F.col("ticker_key").cast("int"),
        F.lit(model).alias("model_name"),
        F.col("forecast_value").cast(PRICE),
        F.col("lower_bound").cast(PRICE),
        F.col("upper_bound").cast(PRICE),
        F.col("run_date").cast("date"),
    )
    return kept.unionByName(fresh)
