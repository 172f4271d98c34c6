"""From raw vendor quotes to the clean daily price panel.

The chain is: newest snapshot -> NaN to NULL -> drop empty bars -> keep the
first-landed copy per (date, ticker) -> forward-fill each price per ticker ->
drop rows still without an adjusted close -> volume to integer -> log return.

Scale notes. The first-landed dedupe is a hash aggregate on (date, ticker)
with a map-side partial step, so the heavy copies of a re-sent ticker (the
benchmark arrives in every batch file) collapse before the shuffle and no key
is hot: each key holds one ticker's copies of one day. The per-ticker windows
that follow partition by ticker, and after the dedupe a ticker holds at most
one row per session of the fixed history, so a window partition is bounded by
the calendar, not by the data volume. All windows share one exchange and sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.functions.columns import (
    nan_to_null,
    safe_div,
    series_window,
    to_date_so_far,
)
from quotewise.sources.tables import PANEL_PRICES, PRICE_FIELDS

PANEL_COLUMNS = ("date", "ticker", *PANEL_PRICES, "volume", "daily_return")


def latest_snapshot_date(raw: DataFrame) -> dt.date:
    """The greatest snapshot_date; fails when the table has no rows."""
    newest = raw.agg(F.max("snapshot_date").alias("d")).first()["d"]
    if newest is None:
        raise ValueError("raw quotes hold no snapshot: nothing to read")
    return newest


def newest_snapshot(raw: DataFrame) -> DataFrame:
    """Rows of the newest extract run only.

    The date is resolved first and then applied as a literal, so the filter
    reaches the Parquet scan (row groups and snapshot partitions are pruned).
    """
    return raw.filter(F.col("snapshot_date") == F.lit(latest_snapshot_date(raw)))


def in_watchlist(df: DataFrame, watchlist: DataFrame, ticker_col: str = "ticker") -> DataFrame:
    """Rows whose ticker equals a listed ticker exactly (case and spaces count).

    ``watchlist`` is any frame with a ``ticker`` column: the watchlist, a
    sector's members or an explicit list. A left-semi join never repeats a
    row however often a ticker is listed; the small list side is broadcast
    by the planner from its file size, or at runtime by adaptive execution.
    """
    keys = watchlist.select(F.col("ticker").alias("_wl_ticker"))
    return df.join(keys, df[ticker_col] == keys["_wl_ticker"], "left_semi")


def select_universe(raw: DataFrame, watchlist: DataFrame, start: str | dt.date = "2018-01-01") -> DataFrame:
    """Raw quotes of watchlist tickers dated on or after ``start``; all snapshots kept."""
    dated = raw.filter(F.col("quote_date") >= F.lit(start).cast("date"))
    return in_watchlist(dated, watchlist)


def normalized_quotes(raw: DataFrame) -> DataFrame:
    """Panel column names, NaN as NULL; keeps ingest_seq for the dedupe."""
    renamed = dict(zip(PRICE_FIELDS, PANEL_PRICES))
    return raw.select(
        F.col("quote_date").alias("date"),
        "ticker",
        *[nan_to_null(src).alias(dst) for src, dst in renamed.items()],
        nan_to_null("volume").alias("volume"),
        "ingest_seq",
    )


def drop_empty_bars(quotes: DataFrame, prices=PANEL_PRICES) -> DataFrame:
    """Drop bars whose five prices are all missing, whatever the volume."""
    return quotes.na.drop(how="all", subset=list(prices))


def keep_first_landed(quotes: DataFrame, keys=("date", "ticker"), seq: str = "ingest_seq", copies: str | None = None) -> DataFrame:
    """Per key keep the row with the smallest load sequence, complete or not.

    One ``min_by`` per column keeps fixed-width buffers, so the plan is a hash
    aggregate that combines map-side and shuffles one candidate per key and
    input partition. Rows sharing a load sequence are identical copies, so
    the columns always come from the same row.
    """
    others = [c for c in quotes.columns if c not in keys]
    aggs = [F.min_by(c, F.col(seq)).alias(c) for c in others]
    if copies:
        aggs.append(F.count(F.lit(1)).alias(copies))
    return quotes.groupBy(*keys).agg(*aggs)


def forward_fill_prices(quotes: DataFrame, prices=PANEL_PRICES) -> DataFrame:
    """Fill each price from the ticker's latest earlier value, with no gap limit."""
    so_far = to_date_so_far(series_window())
    filled = [F.last(p, ignorenulls=True).over(so_far).alias(p) for p in prices]
    rest = [c for c in quotes.columns if c not in prices]
    return quotes.select(*rest, *filled)


def finish_panel(quotes: DataFrame) -> DataFrame:
    """Integer volume (missing is 0, truncated toward zero) and the log return.

    daily_return = ln(P / previous P of the ticker), NULL on the first row or
    when either price is not positive.
    """
    p = F.col("adj_close")
    prev = F.lag("adj_close").over(series_window())
    ret = F.when((p > 0) & (prev > 0), F.log(safe_div(p, prev)))
    return quotes.select(
        "date",
        "ticker",
        *PANEL_PRICES,
        F.coalesce(F.col("volume"), F.lit(0.0)).cast("long").alias("volume"),
        ret.alias("daily_return"),
    )


def first_landed_bars(snapshot: DataFrame, copies: str | None = None) -> DataFrame:
    """Non-empty bars of one snapshot, first-landed copy per (date, ticker).

    With ``copies`` the number of non-empty copies per key is kept too.
    """
    return keep_first_landed(drop_empty_bars(normalized_quotes(snapshot)), copies=copies)


def panel_from_bars(bars: DataFrame, strict: bool = False) -> DataFrame:
    """The clean panel from first-landed bars (fill or drop, volume, return)."""
    if strict:
        kept = bars.na.drop(how="any", subset=list(PANEL_PRICES))
    else:
        kept = forward_fill_prices(bars).filter(F.col("adj_close").isNotNull())
    return finish_panel(kept.drop("ingest_seq"))


def clean_panel(snapshot: DataFrame, strict: bool = False) -> DataFrame:
    """The clean daily panel from the rows of one raw snapshot.

    ``strict`` drops every row with any missing price instead of filling.
    Closed days stay absent and outliers are kept; weekend rows stay.
    """
    return panel_from_bars(first_landed_bars(snapshot), strict)


def dedupe_report_from_bars(bars: DataFrame, copies: str = "_copies") -> DataFrame:
    """Per ticker, non-empty bars and the copies the first-landed rule dropped."""
    return bars.groupBy("ticker").agg(
        F.sum(copies).alias("bars"), F.sum(F.col(copies) - 1).alias("dropped_copies")
    )


def dedupe_report(snapshot: DataFrame) -> DataFrame:
    """Per ticker, non-empty bars and the copies the first-landed rule drops."""
    return dedupe_report_from_bars(first_landed_bars(snapshot, copies="_copies"))
