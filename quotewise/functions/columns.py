"""Column expressions shared by the operators. All run inside whole-stage codegen."""

from __future__ import annotations

import math

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

TRADING_DAYS_PER_YEAR = 252


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL: Spark orders NaN above every number and aggregates keep it."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def is_missing(c: str | Column) -> Column:
    """True for NULL or NaN."""
    x = col(c)
    return x.isNull() | F.isnan(x)


def safe_div(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL (plain division raises under ANSI)."""
    return F.try_divide(num, den)


def date_key(c: str | Column) -> Column:
    """A date as a yyyyMMdd integer."""
    return F.date_format(col(c), "yyyyMMdd").cast("int")


def weekday_mon0(c: str | Column) -> Column:
    """Weekday with Monday = 0 and Sunday = 6 (Spark's dayofweek makes Sunday 1)."""
    return F.weekday(col(c))


def is_weekday(c: str | Column) -> Column:
    return F.weekday(col(c)) < 5


def series_window(key: str = "ticker", order: str = "date") -> WindowSpec:
    """Rows of one series in time order; offsets count rows, not days."""
    return Window.partitionBy(key).orderBy(order)


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    """The current row and the n - 1 rows before it."""
    return w.rowsBetween(-(n - 1), 0)


def to_date_so_far(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(Window.unboundedPreceding, 0)


def full_window(agg, x: Column, w: WindowSpec, n: int) -> Column:
    """agg over exactly n trailing non-NULL values, else NULL (pandas' rolling rule)."""
    frame = trailing(w, n)
    return F.when(F.count(x).over(frame) == n, agg(x).over(frame))


def sqrt_trading_year() -> Column:
    return F.lit(math.sqrt(TRADING_DAYS_PER_YEAR))
