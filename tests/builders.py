"""Small hand-built inputs for unit tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quotewise.sources.tables import PANEL, RAW_QUOTES, WATCHLIST

SNAPSHOT = dt.date(2026, 7, 1)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def raw(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw quote rows; missing price fields default to the adjusted close."""
    out = []
    for i, r in enumerate(rows, start=1):
        adj = r.get("adj_close")
        price = r.get("price", adj if adj is not None else 1.0)
        out.append(
            (
                d(r["date"]),
                r["ticker"],
                r.get("open_price", price),
                r.get("high_price", price),
                r.get("low_price", price),
                r.get("close_price", price),
                adj,
                r.get("volume", 1.0),
                r.get("seq", i),
                r.get("snapshot", SNAPSHOT),
                r.get("batch", 1),
            )
        )
    return spark.createDataFrame(out, RAW_QUOTES)


def panel(spark: SparkSession, ticker: str, prices: list[float], start: str = "2024-01-01") -> DataFrame:
    """A clean panel of one ticker on consecutive calendar days."""
    import math

    first = d(start)
    rows, prev = [], None
    for i, p in enumerate(prices):
        ret = math.log(p / prev) if prev and p > 0 and prev > 0 else None
        rows.append((first + dt.timedelta(days=i), ticker, p, p, p, p, p, 100, ret))
        prev = p
    return spark.createDataFrame(rows, PANEL)


def watchlist(spark: SparkSession, tickers: list[str]) -> DataFrame:
    return spark.createDataFrame(
        [(t, f"{t} Corp", "Sector" + str(i % 5), i + 1) for i, t in enumerate(tickers)], WATCHLIST
    )
