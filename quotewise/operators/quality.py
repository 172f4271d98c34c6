"""Profiling, validation gates and the data-quality audit.

Counts that involve the (date, ticker) grain aggregate per key first and then
globally, so copies of a hot key collapse map-side. Exact quartiles use
distributed positions instead of buffering a whole column in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotewise.functions.columns import is_missing
from quotewise.functions.ranking import positions
from quotewise.session import materialize
from quotewise.sources.tables import PANEL_PRICES, PRICE_FIELDS

DESCRIBED = ("open", "high", "low", "close", "adj_close", "volume", "daily_return")
QUARTILES = (("q25", 0.25), ("q50", 0.5), ("q75", 0.75))
MAX_LOG_RETURN = 0.5
#: A sketched rank is off by at most one in so many values.
SKETCH_ACCURACY = 10_000
#: Distinct values of a quartile's bracket that are counted up as one piece.
VALUES_PER_PART = 100_000


def profile_columns(raw: DataFrame) -> DataFrame:
    """Type, non-null and null counts (NULL or NaN) of every column, in one scan."""
    fields = raw.schema.fields

    def missing(f) -> Column:
        c = F.col(f.name)
        if f.dataType.typeName() in ("double", "float"):
            return is_missing(c)
        return c.isNull()

    counts = raw.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(missing(f)).alias(f"n{i}") for i, f in enumerate(fields)],
    )
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            (F.col("_rows") - F.col(f"n{i}")).alias("non_null"),
            F.col(f"n{i}").alias("nulls"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.inline(F.array(*rows)))


def grain_counts(df: DataFrame, keys: list[str], by: list[str]) -> DataFrame:
    """Per ``by`` group: rows and surplus rows on the ``keys`` grain."""
    per_key = df.groupBy(*by, *keys).agg(F.count(F.lit(1)).alias("_c"))
    return per_key.groupBy(*by).agg(
        F.sum("_c").alias("rows"), F.sum(F.col("_c") - 1).alias("duplicate_rows")
    )


def count_duplicates(raw: DataFrame) -> DataFrame:
    out = grain_counts(raw, ["quote_date", "ticker"], ["snapshot_date"])
    return out.select("snapshot_date", F.col("rows").cast("long"), F.col("duplicate_rows").cast("long"))


def count_zero_volume(panel: DataFrame) -> DataFrame:
    return panel.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("volume") == 0).alias("zero_volume_rows")
    )


def ticker_coverage(panel: DataFrame) -> DataFrame:
    return panel.groupBy("ticker").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("rows")
    )


def _long_values(panel: DataFrame, columns=DESCRIBED) -> DataFrame:
    """(column_name, value) for every non-NULL cell of the described columns."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
    return panel.select(F.inline(cells)).filter(F.col("value").isNotNull())


def describe_prices(panel: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """Count, mean, sample deviation, extremes and quartiles of each panel column.

    Exact quartiles interpolate linearly at position (count - 1) f of the
    sorted values. With ``approx_accuracy`` the quartiles come from a quantile
    sketch whose rank error is at most count / accuracy.
    """
    if approx_accuracy is None:
        # The values feed the moments, the sketch and the selection; compute them once.
        panel = materialize(panel.select(*DESCRIBED), "describe")
    long = _long_values(panel)
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    if approx_accuracy is not None:
        qs = long.groupBy("column_name").agg(
            F.percentile_approx("value", [f for _, f in QUARTILES], approx_accuracy).alias("_q")
        )
        quart = qs.select("column_name", *[F.col("_q")[i].alias(name) for i, (name, _) in enumerate(QUARTILES)])
    else:
        quart = _exact_quartiles(panel)
    out = stats.join(quart, "column_name")
    return out.select("column_name", F.col("count").cast("long"), "mean", "std", "min", "q25", "q50", "q75", "max")


def _exact_quartiles(panel: DataFrame, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """column_name, q25, q50 and q75 by selection instead of a sort of all values.

    A quantile sketch gives two values between which a quartile's neighbours
    must lie. The values below them are only counted; the few between them are
    numbered.
    """
    counts = panel.agg(*(F.count(c).alias(c) for c in DESCRIBED)).first()
    wanted = [(c, name, (counts[c] - 1) * f, counts[c]) for c in DESCRIBED for name, f in QUARTILES if counts[c]]
    spark = panel.sparkSession
    if not wanted:
        return spark.createDataFrame([], "column_name string, q25 double, q50 double, q75 double")

    def ends(at: float, n: int) -> list[float]:
        """Shares of the values surely before and surely after position ``at``."""
        return [max(0.0, at / n - 2 / accuracy - 2 / n), min(1.0, at / n + 2 / accuracy + 3 / n)]

    shares = {c: [end for k, _, at, n in wanted if k == c for end in ends(at, n)] for c in DESCRIBED if counts[c]}
    sketched = panel.agg(*(F.percentile_approx(F.col(c).cast("double"), share, accuracy) for c, share in shares.items())).first()
    bounds = [value for column in sketched for value in column]
    brackets = [(c, name, at, *bounds[2 * k : 2 * k + 2]) for k, (c, name, at, _) in enumerate(wanted)]
    below = panel.agg(*(F.count_if(F.col(c) < low) for c, _, _, low, _ in brackets)).first()
    cells = [
        F.struct(F.lit(f"{c} {name}").alias("quartile"), F.when(F.col(c).between(low, high), F.col(c).cast("double")).alias("value"))
        for c, name, _, low, high in brackets
    ]
    # Equal values count as one row, so a value that fills a bracket is no burden.
    bracketed = F.filter(F.array(*cells), lambda cell: cell["value"].isNotNull())
    inside = panel.select(F.inline(bracketed)).groupBy("quartile", "value").agg(F.count(F.lit(1)).alias("n"))
    inside = positions(inside, [F.asc("value")], "place", group="quartile")
    part = F.floor(F.col("place") / VALUES_PER_PART)
    parts = inside.groupBy("quartile", part.alias("part")).agg(F.sum("n").alias("rows"))
    earlier = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("quartile", "part", F.coalesce(F.sum("rows").over(earlier("quartile").orderBy("part")), F.lit(0)).alias("before"))
    places = spark.createDataFrame([(f"{c} {name}", c, name, at, n) for (c, name, at, *_), n in zip(brackets, below)], "quartile string, column_name string, q string, at double, below long")
    started = F.coalesce(F.sum("n").over(earlier("quartile", "part").orderBy("place")), F.lit(0)) + F.col("before") + F.col("below")
    ranked = inside.withColumn("part", part).join(parts, ["quartile", "part"]).join(places, "quartile").withColumn("start", started)
    holds = lambda position: F.max(F.when((F.col("start") <= position) & (position < F.col("start") + F.col("n")), F.col("value")))
    low, high = holds(F.floor("at")), holds(F.ceil("at"))
    found = ranked.groupBy("column_name", "q", "at").agg(low.alias("low"), high.alias("high"))
    value = F.col("low") + (F.col("at") - F.floor("at")) * (F.col("high") - F.col("low"))
    return found.groupBy("column_name").pivot("q", [n for n, _ in QUARTILES]).agg(F.first(value))


def dataset_summary(raw: DataFrame, panel: DataFrame, newest) -> DataFrame:
    """Rows and distinct tickers per raw snapshot, plus the clean panel's."""
    per_snap = raw.groupBy("snapshot_date", "ticker").agg(F.count(F.lit(1)).alias("_c"))
    raw_rows = per_snap.groupBy("snapshot_date").agg(
        F.sum("_c").alias("rows"), F.count(F.lit(1)).alias("tickers")
    ).select(F.lit("raw").alias("dataset"), "snapshot_date", "rows", "tickers")
    per_ticker = panel.groupBy("ticker").agg(F.count(F.lit(1)).alias("_c"))
    clean = per_ticker.agg(F.sum("_c").alias("rows"), F.count(F.lit(1)).alias("tickers")).select(
        F.lit("clean").alias("dataset"),
        F.lit(newest).cast("date").alias("snapshot_date"),
        F.coalesce(F.col("rows"), F.lit(0)).alias("rows"),
        "tickers",
    )
    both = raw_rows.unionByName(clean)
    return both.select("dataset", "snapshot_date", F.col("rows").cast("long"), F.col("tickers").cast("long"))


def approx_distinct_tickers(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct tickers per snapshot (relative error ~rsd)."""
    return raw.groupBy("snapshot_date").agg(
        F.approx_count_distinct("ticker", rsd).cast("long").alias("approx_tickers")
    )


def gate_measures(panel: DataFrame) -> DataFrame:
    """The five gate measures of a panel in one row."""
    per_key = panel.groupBy("date", "ticker").agg(
        F.count(F.lit(1)).alias("_c"),
        F.count_if(F.col("adj_close").isNull()).alias("_null"),
        F.count_if(F.col("adj_close") <= 0).alias("_nonpos"),
        F.max(F.abs("daily_return")).alias("_maxabs"),
    )
    return per_key.agg(
        F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("double").alias("unique_grain"),
        F.coalesce(F.sum("_null"), F.lit(0)).cast("double").alias("no_null_price"),
        F.coalesce(F.sum("_nonpos"), F.lit(0)).cast("double").alias("positive_price"),
        F.count_distinct("ticker").cast("double").alias("ticker_count"),
        F.max("_maxabs").alias("max_abs_return"),
    )


def validate_prices(panel: DataFrame, expected_tickers: int = 10) -> DataFrame:
    """One (check, observed, passed) row per gate; returns rows even on failure."""
    m = gate_measures(panel)
    checks = [
        ("unique_grain", F.col("unique_grain") == 0),
        ("no_null_price", F.col("no_null_price") == 0),
        ("positive_price", F.col("positive_price") == 0),
        ("ticker_count", F.col("ticker_count") == float(expected_tickers)),
        ("max_abs_return", F.coalesce(F.col("max_abs_return") < MAX_LOG_RETURN, F.lit(False))),
    ]
    rows = [
        F.struct(F.lit(name).alias("check"), F.col(name).alias("observed"), passed.alias("passed"))
        for name, passed in checks
    ]
    return m.select(F.inline(F.array(*rows)))


def audit_report(raw_watch: DataFrame, panel: DataFrame, expected_tickers: int = 10) -> DataFrame:
    """Check, Result, Status rows over the newest raw watchlist rows and the clean panel."""
    raw_cols = [*PRICE_FIELDS, "volume"]
    raw_key = raw_watch.groupBy("quote_date", "ticker").agg(
        F.count(F.lit(1)).alias("_c"),
        F.sum(sum(is_missing(c).cast("int") for c in raw_cols)).alias("_miss"),
    )
    raw_m = raw_key.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).alias("raw_rows"),
        F.coalesce(F.sum("_miss"), F.lit(0)).alias("raw_missing"),
        F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).alias("raw_dupes"),
    )
    clean_key = panel.groupBy("date", "ticker").agg(
        F.count(F.lit(1)).alias("_c"),
        F.sum(sum(F.col(c).isNull().cast("int") for c in PANEL_PRICES)).alias("_nulls"),
        F.count_if(F.col("adj_close") <= 0).alias("_nonpos"),
        F.count_if(F.col("volume") == 0).alias("_zero"),
        F.max(F.abs("daily_return")).alias("_maxabs"),
    )
    clean_m = clean_key.agg(
        F.count_distinct("ticker").alias("tickers"),
        F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).alias("clean_dupes"),
        F.coalesce(F.sum("_nulls"), F.lit(0)).alias("clean_nulls"),
        F.coalesce(F.sum("_nonpos"), F.lit(0)).alias("nonpos"),
        F.coalesce(F.sum("_zero"), F.lit(0)).alias("zero_vol"),
        F.bround(F.max("_maxabs") * 100, 2).alias("max_ret_pct"),
        F.date_format(F.min("date"), "yyyy-MM-dd").alias("start"),
        F.date_format(F.max("date"), "yyyy-MM-dd").alias("end"),
    )
    # Two one-row aggregates side by side: stack them and keep each column's value.
    stacked = raw_m.unionByName(clean_m, allowMissingColumns=True)
    m = stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in stacked.columns])

    def count_row(check: str, value: Column, fail_when_positive: bool) -> Column:
        status = F.when(value > 0, "FAIL").otherwise("PASS") if fail_when_positive else F.lit("PASS")
        return F.struct(F.lit(check).alias("Check"), value.cast("long").cast("string").alias("Result"), status.alias("Status"))

    mx = F.col("max_ret_pct")
    rows = [
        count_row("Raw rows", F.col("raw_rows"), False),
        F.struct(
            F.lit("Tickers").alias("Check"),
            F.col("tickers").cast("string").alias("Result"),
            F.when(F.col("tickers") == expected_tickers, "PASS").otherwise("FAIL").alias("Status"),
        ),
        count_row("Raw missing fields", F.col("raw_missing"), False),
        count_row("Duplicate (Date,Ticker)", F.col("raw_dupes"), True),
        count_row("Processed duplicate (date,ticker)", F.col("clean_dupes"), True),
        count_row("Processed null price fields", F.col("clean_nulls"), True),
        count_row("Non-positive adjusted prices", F.col("nonpos"), True),
        count_row("Zero-volume processed rows", F.col("zero_vol"), False),
        F.struct(
            F.lit("Maximum absolute daily log return").alias("Check"),
            F.format_string("%.2f", mx).alias("Result"),
            F.when(mx.isNull() | (mx < 50), "PASS").otherwise("FAIL").alias("Status"),
        ),
        F.struct(F.lit("Historical start").alias("Check"), F.col("start").alias("Result"), F.lit("PASS").alias("Status")),
        F.struct(F.lit("Historical end").alias("Check"), F.col("end").alias("Result"), F.lit("PASS").alias("Status")),
    ]
    return m.select(F.inline(F.array(*rows)))


def snapshot_restatements(raw: DataFrame) -> DataFrame:
    """Adjusted closes that changed between consecutive snapshots of a quote.

    Each extract run re-sends full histories, and dividends restate earlier
    adjusted closes. Per (snapshot, date, ticker) the first-landed non-empty
    bar is kept (a map-side combined aggregate); then, per (ticker, date),
    consecutive snapshots are compared. A (ticker, date) group holds one row
    per extract run, so the window is bounded by the number of runs.
    """
    from pyspark.sql import Window

    from quotewise.functions.columns import nan_to_null

    prices = raw.select(
        "snapshot_date",
        "quote_date",
        "ticker",
        "ingest_seq",
        *[nan_to_null(c).alias(c) for c in PRICE_FIELDS],
    ).na.drop(how="all", subset=list(PRICE_FIELDS))
    first = prices.groupBy("snapshot_date", "quote_date", "ticker").agg(
        F.min_by("adj_close", "ingest_seq").alias("adj_close")
    )
    w = Window.partitionBy("ticker", "quote_date").orderBy("snapshot_date")
    paired = first.select(
        "ticker",
        "quote_date",
        "snapshot_date",
        F.lag("snapshot_date").over(w).alias("previous_snapshot"),
        F.lag("adj_close").over(w).alias("previous_adj_close"),
        "adj_close",
    )
    changed = paired.filter(
        F.col("previous_snapshot").isNotNull() & (F.col("adj_close") != F.col("previous_adj_close"))
    )
    prev = F.col("previous_adj_close")
    return changed.select(
        "ticker",
        "quote_date",
        "snapshot_date",
        "previous_snapshot",
        "previous_adj_close",
        "adj_close",
        F.when(prev > 0, (F.col("adj_close") / prev - 1) * 100).alias("change_pct"),
    )
