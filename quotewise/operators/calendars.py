"""Calendars: the date dimension, weekday grids and future forecast dates.

Grids are generated per ticker with ``sequence`` and ``explode`` from the
ticker's own first and last date, so the work is split by ticker and no
calendar table has to be joined to the whole panel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.functions.columns import date_key, is_weekday, series_window, to_date_so_far

DIM_DATE_START = "2018-01-01"
DIM_DATE_END = "2027-12-31"
_DAYS = "array<struct<date:date,adj_close:double,present:boolean>>"


def build_dim_date(spark: SparkSession, start: str | dt.date = DIM_DATE_START, end: str | dt.date = DIM_DATE_END) -> DataFrame:
    """One row per calendar day, both ends included.

    Month end is the last calendar day of the month, not the last session.
    Every day starts as a non-trading day; flags are set from price facts.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("full_date")
    )
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        F.lit(False).alias("is_trading_day"),
        (d == F.last_day(d)).alias("is_month_end"),
    )


def resample_business_days(panel: DataFrame) -> DataFrame:
    """Every weekday between each ticker's first and last weekday row, filled forward.

    Weekend rows are dropped first. A weekday without a panel row takes the
    latest earlier weekday value and is marked ``filled``: each row is
    repeated up to the day before the next one, so nothing is joined.
    """
    w = series_window()
    weekdays = panel.filter(is_weekday("date")).select(
        "ticker",
        F.col("date").alias("_from"),
        F.last("adj_close", ignorenulls=True).over(to_date_so_far(w)).alias("adj_close"),
        F.greatest("date", F.date_sub(F.lead("date").over(w), 1)).alias("_to"),
    )
    days = weekdays.select("ticker", "_from", "adj_close", F.explode(F.sequence("_from", "_to")).alias("date"))
    return days.filter(is_weekday("date")).select("ticker", "date", "adj_close", (F.col("date") > F.col("_from")).alias("filled"))


def future_business_days(last_dates: DataFrame, horizon: int = 30) -> DataFrame:
    """The ``horizon`` weekdays strictly after each ticker's last date (holidays kept).

    A window of horizon / 5 * 7 + 7 calendar days always holds enough weekdays.
    """
    reach = (horizon // 5 + 2) * 7
    cands = last_dates.select(
        "ticker",
        F.filter(
            F.sequence(F.date_add("last_date", 1), F.date_add("last_date", reach)),
            lambda d: F.weekday(d) < 5,
        ).alias("_days"),
    )
    out = cands.select("ticker", F.posexplode(F.slice("_days", 1, horizon)).alias("_i", "date"))
    return out.select("ticker", (F.col("_i") + 1).cast("int").alias("step"), "date")


def future_sessions(last_dates: DataFrame, holidays: DataFrame, market: str = "XEXA", horizon: int = 30) -> DataFrame:
    """The next ``horizon`` exchange sessions after each ticker's last date.

    Sessions are weekdays that are not a listed holiday of ``market``. The
    candidate window grows with the number of closed days so the horizon is
    always reached; the holiday list of one market is a small dimension.
    """
    closed = holidays.filter(F.col("market") == F.lit(market)).select(F.col("holiday_date").alias("date")).distinct()
    n_closed = closed.count()
    reach = (horizon // 5 + 2) * 7 + 2 * n_closed
    cands = last_dates.select(
        "ticker",
        F.explode(F.sequence(F.date_add("last_date", 1), F.date_add("last_date", reach))).alias("date"),
    ).filter(is_weekday("date"))
    open_days = cands.join(closed, "date", "left_anti")
    numbered = open_days.withColumn("step", F.row_number().over(series_window()).cast("int"))
    return numbered.filter(F.col("step") <= horizon).select("ticker", "step", "date")


def last_dates(panel: DataFrame) -> DataFrame:
    return panel.groupBy("ticker").agg(F.max("date").alias("last_date"))


def trading_calendar_audit(panel: DataFrame, holidays: DataFrame, market: str = "XEXA") -> DataFrame:
    """Sessions without a price between a ticker's first and last date, and prices on closed days.

    Every row brings the days up to the ticker's next row along, so the panel
    is read once and only the short list of closed days is joined.
    """
    listed = holidays.filter(F.col("market") == F.lit(market)).select(F.col("holiday_date").alias("date")).distinct()
    rows = panel.select("ticker", "date", "adj_close", F.lead("date").over(series_window()).alias("following"))
    gap = F.when(F.col("following") > F.date_add("date", 1), F.sequence(F.date_add("date", 1), F.date_sub("following", 1)))
    absent = F.transform(gap, lambda d: F.struct(d.alias("date"), F.lit(None).cast("double").alias("adj_close"), F.lit(False).alias("present")))
    own = F.array(F.struct("date", "adj_close", F.lit(True).alias("present")))
    days = rows.select("ticker", F.inline(F.concat(own, F.coalesce(absent, F.array().cast(_DAYS)))))
    marked = days.join(listed.withColumn("listed", F.lit(True)), "date", "left")
    closed = F.col("listed").isNotNull() | ~is_weekday("date")
    return marked.filter(F.col("present") == closed).select(
        "ticker", "date", F.when(F.col("present"), "closed day").otherwise("missing session").alias("issue"), "adj_close"
    )
