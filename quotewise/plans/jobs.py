"""Jobs that publish tables: the refresh chain, the star schema, forecasts,
backtests, the feature table and CSV exports.

Every job writes below a warehouse folder (``warehouse_root``; by default a
new folder below the session's shared checkpoint folder). Tables are published
through commit logs (``VersionedTables``): a job validates first, writes new
folders, and commits last, so a failed gate or a lost executor leaves the
previously published state in force, and a rerun resumes by running the
unfinished stage again.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.functions.columns import date_key
from quotewise.operators import backtest, calendars, cleaning, features, modeling, quality, warehouse
from quotewise.plans import inputs
from quotewise.session import fresh_dir, materialize
from quotewise.sources import tables
from quotewise.sources.csv_files import replace_csv_files
from quotewise.sources.raw_store import RawStore, long_quotes_from_wide
from quotewise.sources.versioned import VersionedTables

log = logging.getLogger(__name__)

DEFAULT_RUN_DATE = dt.date(2026, 7, 2)


class GateFailure(RuntimeError):
    """The clean panel failed a validation gate; nothing was published."""


@dataclasses.dataclass
class Warehouse:
    """Folder layout of one warehouse."""

    root: str

    @classmethod
    def resolve(cls, spark: SparkSession, root: str | None) -> "Warehouse":
        return cls(root or fresh_dir(spark, "warehouse"))

    @property
    def raw(self) -> RawStore:
        return RawStore(f"{self.root}/raw_store")

    @property
    def panel(self) -> VersionedTables:
        return VersionedTables(f"{self.root}/clean_panel")

    @property
    def star(self) -> VersionedTables:
        return VersionedTables(f"{self.root}/star")

    @property
    def dim_ticker(self) -> VersionedTables:
        return VersionedTables(f"{self.root}/dim_ticker")

    @property
    def dropped_rows(self) -> VersionedTables:
        return VersionedTables(f"{self.root}/dropped_rows")

    @property
    def forecasts(self) -> VersionedTables:
        return VersionedTables(f"{self.root}/forecasts")

    @property
    def backtests(self) -> VersionedTables:
        return VersionedTables(f"{self.root}/backtests")

    @property
    def features(self) -> VersionedTables:
        return VersionedTables(f"{self.root}/features")

    @property
    def exports(self) -> VersionedTables:
        return VersionedTables(f"{self.root}/exports")


# ---------------------------------------------------------------- landing


def extract_raw_snapshot(
    spark: SparkSession,
    base_dir: str,
    run_date: dt.date = DEFAULT_RUN_DATE,
    start: str = "2018-01-01",
    warehouse_root: str | None = None,
) -> DataFrame:
    """Land the wide vendor download of the watchlist as the ``run_date`` raw snapshot."""
    wh = Warehouse.resolve(spark, warehouse_root)
    entries = inputs.watchlist_entries(spark, base_dir)
    present = set(spark.read.parquet(tables.table_path(base_dir, "wide_quotes")).columns)
    wanted = [(t, pos) for t, pos in entries if t in present]
    wide = tables.read_wide_quotes(spark, base_dir, [t for t, _ in wanted])
    quotes = long_quotes_from_wide(wide, wanted, run_date, start)
    folder = wh.raw.land(spark, quotes, run_date)
    return spark.read.schema(tables.RAW_QUOTES).parquet(f"{folder}/quotes")


# ----------------------------------------------------------- clean and gate


def gate_failures(panel: DataFrame, expected_tickers: int = 10) -> list[str]:
    gates = quality.validate_prices(panel, expected_tickers).collect()
    return [f"{g['check']} (observed {g['observed']})" for g in gates if not g["passed"]]


def clean_latest_snapshot(
    spark: SparkSession,
    base_dir: str,
    warehouse_root: str | None = None,
    raw: DataFrame | None = None,
    expected_tickers: int = 10,
) -> DataFrame:
    """Clean the newest snapshot for the watchlist, gate it, and publish it whole.

    The panel is staged in a new folder, validated from the staged files,
    and committed only when all five gates pass; otherwise GateFailure is
    raised and the previously published panel stays current.
    """
    wh = Warehouse.resolve(spark, warehouse_root)
    raw = raw if raw is not None else inputs.raw_quotes(spark, base_dir)
    newest = cleaning.latest_snapshot_date(raw)
    snapshot = raw.filter(F.col("snapshot_date") == F.lit(newest))
    watch = cleaning.in_watchlist(snapshot, inputs.watchlist(spark, base_dir))
    # One pass over the raw snapshot: the first-landed bars, with their copy
    # counts, feed both the panel and the dedupe report.
    bars = materialize(cleaning.first_landed_bars(watch, copies="_copies"), "first-landed")
    panel = cleaning.panel_from_bars(bars.drop("_copies"))
    report = cleaning.dedupe_report_from_bars(bars)
    staged = wh.panel.stage(spark, {"panel": panel, "dedupe_report": report}, key=newest.isoformat())
    written = spark.read.schema(tables.PANEL).parquet(f"{staged[2]}/panel")
    failed = gate_failures(written, expected_tickers)
    if failed:
        raise GateFailure("clean panel not published; failed gates: " + ", ".join(failed))
    dropped = spark.read.parquet(f"{staged[2]}/dedupe_report").agg(F.sum("dropped_copies")).first()[0]
    log.info("first-landed dedupe dropped %s copies", dropped)
    wh.panel.commit(spark, staged)
    return written


#: The area of the warehouse that publishes each table.
AREAS = {"dim_ticker": "dim_ticker", "dim_date": "star", "fact_daily_prices": "star", "fact_forecasts": "forecasts"}


def read_warehouse_table(spark: SparkSession, warehouse_root: str, table: str) -> DataFrame:
    """The newest published version of one warehouse table; fails when there is none."""
    if table not in AREAS:
        raise ValueError(f"the warehouse has no table {table!r}; its tables are {', '.join(AREAS)}")
    wh = Warehouse(warehouse_root)
    rows = _published_dim_ticker(spark, wh) if table == "dim_ticker" else getattr(wh, AREAS[table]).read(spark, table)
    if rows is None:
        raise ValueError(f"the warehouse has not published {table!r} yet")
    return rows


def published_panel(spark: SparkSession, warehouse_root: str, snapshot: dt.date | None = None) -> DataFrame | None:
    """The newest published panel, or the one cleaned from ``snapshot``; None if absent."""
    versions = Warehouse(warehouse_root).panel
    if snapshot is not None:
        head = versions.latest(spark, key=snapshot.isoformat())
        folder = head[1] if head else None
    else:
        head = versions.newest(spark)
        folder = head[2] if head else None
    return spark.read.schema(tables.PANEL).parquet(f"{folder}/panel") if folder else None


# --------------------------------------------------------------- star schema


def seed_dim_ticker(spark: SparkSession, base_dir: str, current: DataFrame | None = None) -> DataFrame:
    """The ticker dimension after seeding from the watchlist (only when empty)."""
    rows, _ = warehouse.seed_dim_ticker(current, inputs.watchlist(spark, base_dir))
    return rows


def _stop_on(violations: DataFrame, table: str) -> None:
    """Raise GateFailure when a (rule, v) report has violations."""
    broken = [r["rule"] for r in violations.collect() if r["v"]]
    if broken:
        raise GateFailure(f"{table} not published; violated rules: " + ", ".join(broken))


def publish_dim_ticker(spark: SparkSession, base_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Write the ticker dimension from the watchlist when it is still empty; returns the published rows."""
    return _dim_ticker(spark, Warehouse.resolve(spark, warehouse_root), base_dir)


def scan_warehouse_table(
    spark: SparkSession,
    base_dir: str,
    table: str = "dim_ticker",
    columns: tuple[str, ...] = ("ticker_key", "ticker"),
    warehouse_root: str | None = None,
) -> DataFrame:
    """Chosen columns of a table as last published; the ticker dimension is seeded first when missing."""
    wh = Warehouse.resolve(spark, warehouse_root)
    if table == "dim_ticker":
        _dim_ticker(spark, wh, base_dir)
    return read_warehouse_table(spark, wh.root, table).select(*columns)


def _published_dim_ticker(spark: SparkSession, wh: Warehouse) -> DataFrame | None:
    """The ticker dimension as loaded last with a price fact, else as seeded; None if absent."""
    loaded = wh.star.read(spark, "dim_ticker")
    return loaded if loaded is not None else wh.dim_ticker.read(spark, "dim_ticker")


def _dim_ticker(spark: SparkSession, wh: Warehouse, base_dir: str) -> DataFrame:
    current = _published_dim_ticker(spark, wh)
    rows, write = warehouse.seed_dim_ticker(current, inputs.watchlist(spark, base_dir))
    if write:
        _stop_on(warehouse.dimension_violations(rows), "ticker dimension")
        wh.dim_ticker.publish(spark, {"dim_ticker": rows})
        return wh.dim_ticker.read(spark, "dim_ticker")
    return rows


def _publish_star(spark: SparkSession, wh: Warehouse, dim_ticker: DataFrame, keyed: DataFrame, report: dict[str, DataFrame]) -> DataFrame:
    """Publish dimensions, price fact and a report together, or nothing; returns the fact.

    Key, not-null and reference rules are checked on the staged fact before
    the commit. Trading days are flagged from its dates; no flag is cleared.
    """
    previous = wh.star.read(spark, "dim_date")
    dim_date = previous if previous is not None else calendars.build_dim_date(spark)
    staged = wh.star.stage(spark, {"dim_ticker": dim_ticker, "fact_daily_prices": warehouse.fact_daily_prices(keyed), **report})
    written = spark.read.parquet(f"{staged[2]}/fact_daily_prices")
    flagged = warehouse.flag_trading_days(dim_date, written)
    flagged.write.mode("errorifexists").parquet(f"{staged[2]}/dim_date")
    bad = warehouse.fact_violations(written, spark.read.parquet(f"{staged[2]}/dim_date"), dim_ticker)
    _stop_on(bad, "price fact")
    wh.star.commit(spark, staged)
    return written


def load_star_schema(
    spark: SparkSession, base_dir: str, warehouse_root: str | None = None, panel: DataFrame | None = None
) -> DataFrame:
    """Publish the price fact and the flagged calendar together; returns the fact.

    The panel defaults to a fresh run of ``clean_latest_snapshot``, whose
    gates stop the load.
    """
    wh = Warehouse.resolve(spark, warehouse_root)
    if panel is None:
        panel = clean_latest_snapshot(spark, base_dir, wh.root)
    dim_ticker = _dim_ticker(spark, wh, base_dir)
    keyed, dropped = warehouse.attach_surrogate_keys(panel, dim_ticker)
    return _publish_star(spark, wh, dim_ticker, keyed, {"dropped_rows": dropped})


def load_universe_warehouse(spark: SparkSession, base_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Load every ticker of the newest snapshot into the star schema; returns the price fact.

    New securities join the ticker dimension. A suspect ticker is held back
    with all its rows and never stops the load or changes another ticker; the
    published table ``held_back`` names it with its reasons.
    """
    wh = Warehouse.resolve(spark, warehouse_root)
    seeded, _ = warehouse.seed_dim_ticker(_published_dim_ticker(spark, wh), inputs.watchlist(spark, base_dir))
    dim_ticker = materialize(warehouse.extend_dim_ticker(seeded, tables.read_table(spark, base_dir, "securities")), "dim-ticker")
    _stop_on(warehouse.dimension_violations(dim_ticker), "ticker dimension")
    panel = materialize(inputs.clean_prices(spark, base_dir), "panel")
    suspects = warehouse.suspect_tickers(panel, dim_ticker, calendars.DIM_DATE_START, calendars.DIM_DATE_END)
    held_back = materialize(suspects, "held-back")
    keyed, _ = warehouse.attach_surrogate_keys(panel, dim_ticker.join(held_back, "ticker", "left_anti"))
    fact = _publish_star(spark, wh, dim_ticker, keyed, {"held_back": held_back})
    log.info("%s tickers were held back; see held_back beside the price fact", held_back.count())
    return fact


def refresh_warehouse(
    spark: SparkSession, base_dir: str, run_date: dt.date = DEFAULT_RUN_DATE, warehouse_root: str | None = None
) -> DataFrame:
    """Land the new download, clean and gate the newest snapshot, reload the star schema.

    A stage that fails stops the chain; published tables keep their state
    (the landed snapshot stays). The refresh log notes which landed snapshot
    each panel was cleaned from and which was loaded. A rerun after a stop
    resumes at the first unfinished stage; a rerun after a finished run lands
    the download again, so changed prices always reach the fact.
    """
    wh = Warehouse.resolve(spark, warehouse_root)
    steps = VersionedTables(f"{wh.root}/refreshes")
    done = steps.heads(spark)
    day = run_date.isoformat()
    landed = wh.raw.versions.latest(spark, key=day)
    if landed is None or done.get(f"loaded {day}", (0, ""))[1] == landed[1]:
        extract_raw_snapshot(spark, base_dir, run_date, warehouse_root=wh.root)
        landed = wh.raw.versions.latest(spark, key=day)
    cleaned = f"panel {landed[1]}"
    if cleaned in done:
        panel = spark.read.schema(tables.PANEL).parquet(done[cleaned][1])
    else:
        raw = wh.raw.read(spark, inputs.raw_quotes(spark, base_dir))
        panel = clean_latest_snapshot(spark, base_dir, wh.root, raw=raw)
        steps.commit(spark, (len(done) + 1, cleaned, f"{wh.panel.newest(spark)[2]}/panel"))
    fact = load_star_schema(spark, base_dir, wh.root, panel=panel)
    steps.commit(spark, (len(done) + 2, f"loaded {day}", landed[1]))
    return fact


def attach_surrogate_keys(spark: SparkSession, base_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Panel rows (universe 'all') keyed by an empty-start ticker dimension.

    The dropped rows are counted per ticker in the warehouse's ``dropped_rows``.
    """
    wh = Warehouse.resolve(spark, warehouse_root)
    panel = materialize(inputs.clean_prices(spark, base_dir), "panel")
    keyed, dropped = warehouse.attach_surrogate_keys(panel, seed_dim_ticker(spark, base_dir))
    folder = wh.dropped_rows.publish(spark, {"dropped_rows": dropped})
    tickers, rows = spark.read.parquet(f"{folder}/dropped_rows").agg(F.count(F.lit(1)), F.sum("dropped_rows")).first()
    log.info("%s rows of %s tickers outside the dimension were dropped; see %s", rows or 0, tickers, folder)
    return keyed


def _gated_star(spark: SparkSession, base_dir: str):
    """Fact, calendar and ticker dimension as a load would write them (no write)."""
    panel = inputs.clean_prices(spark, base_dir, "watchlist")
    dim_ticker = seed_dim_ticker(spark, base_dir)
    if gate_failures(panel):
        panel = panel.limit(0)
    fact = warehouse.fact_daily_prices(warehouse.attach_surrogate_keys(panel, dim_ticker)[0])
    dim_date = warehouse.flag_trading_days(calendars.build_dim_date(spark), fact)
    return fact, dim_date, dim_ticker


def flag_trading_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return _gated_star(spark, base_dir)[1]


def vw_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    fact, dim_date, dim_ticker = _gated_star(spark, base_dir)
    return warehouse.vw_prices(fact, dim_date, dim_ticker)


def vw_price_analytics(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse.vw_price_analytics(vw_prices(spark, base_dir))


def vw_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    stored = tables.read_table(spark, base_dir, "stored_forecasts")
    return warehouse.vw_forecasts(stored, calendars.build_dim_date(spark), seed_dim_ticker(spark, base_dir))


def check_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    wl = inputs.watchlist(spark, base_dir)
    return warehouse.check_constraints(
        tables.read_table(spark, base_dir, "securities"),
        tables.read_table(spark, base_dir, "stored_forecasts"),
        calendars.build_dim_date(spark),
        wl.select(F.col("list_position").alias("ticker_key")),
    )


# ---------------------------------------------------------------- forecasts


def _forecast_store(spark: SparkSession, wh: Warehouse, base_dir: str) -> DataFrame:
    current = wh.forecasts.read(spark, "fact_forecasts")
    return current if current is not None else tables.read_table(spark, base_dir, "stored_forecasts")


def _replace_model(spark: SparkSession, wh: Warehouse, base_dir: str, new_rows: DataFrame, model: str) -> DataFrame:
    """Publish the store with ``model``'s rows replaced; an empty result is rejected."""
    new_rows = materialize(new_rows, "new-forecasts")
    if new_rows.isEmpty():
        raise ValueError(f"no new {model} forecasts: the stored rows are kept")
    store = _forecast_store(spark, wh, base_dir)
    after = warehouse.replace_model_rows(store, new_rows, model)
    folder = wh.forecasts.publish(spark, {"fact_forecasts": after})
    return spark.read.parquet(f"{folder}/fact_forecasts")


def _weekday_series(spark: SparkSession, base_dir: str, panel: DataFrame | None) -> DataFrame:
    panel = panel if panel is not None else inputs.clean_prices(spark, base_dir, "watchlist")
    return calendars.resample_business_days(panel)


def replace_naive_forecasts(
    spark: SparkSession,
    base_dir: str,
    run_date: dt.date = DEFAULT_RUN_DATE,
    horizon: int = 30,
    warehouse_root: str | None = None,
) -> DataFrame:
    """Last-value forecasts for the watchlist replace the store's NAIVE rows."""
    wh = Warehouse.resolve(spark, warehouse_root)
    panel = materialize(inputs.clean_prices(spark, base_dir, "watchlist"))
    failed = gate_failures(panel)
    if failed:
        raise GateFailure("forecasts need a gated panel; failed gates: " + ", ".join(failed))
    last = panel.groupBy("ticker").agg(F.max_by("adj_close", "date").alias("last_price"), F.max("date").alias("last_date"))
    days = calendars.future_business_days(last.select("ticker", "last_date"), horizon)
    keys = inputs.watchlist(spark, base_dir).select("ticker", F.col("list_position").cast("int").alias("ticker_key"))
    rows = days.join(last, "ticker").join(keys, "ticker").select(
        "ticker_key",
        "step",
        date_key("date").alias("date_key"),
        F.col("last_price").cast(warehouse.PRICE).alias("forecast_value"),
        F.lit(None).cast(warehouse.PRICE).alias("lower_bound"),
        F.lit(None).cast(warehouse.PRICE).alias("upper_bound"),
        F.lit(run_date).cast("date").alias("run_date"),
    )
    return _replace_model(spark, wh, base_dir, rows, "NAIVE")


def forecast_arima_job(
    spark: SparkSession,
    base_dir: str,
    run_date: dt.date | None = None,
    horizon: int = 30,
    warehouse_root: str | None = None,
) -> DataFrame:
    """Fit, select and forecast ARIMA per watchlist ticker; replace the ARIMA rows.

    Returns the new ARIMA rows as stored.
    """
    wh = Warehouse.resolve(spark, warehouse_root)
    run_date = run_date or dt.date.today()
    panel = materialize(inputs.clean_prices(spark, base_dir, "watchlist"))
    failed = gate_failures(panel)
    if failed:
        raise GateFailure("forecasts need a gated panel; failed gates: " + ", ".join(failed))
    series = calendars.resample_business_days(panel)
    paths = modeling.price_bounds(modeling.forecast_paths(series, horizon))
    days = calendars.future_business_days(calendars.last_dates(series), horizon)
    keys = inputs.watchlist(spark, base_dir).select("ticker", F.col("list_position").cast("int").alias("ticker_key"))
    rows = paths.join(days, ["ticker", "step"]).join(keys, "ticker").select(
        "ticker_key",
        "step",
        date_key("date").alias("date_key"),
        F.col("forecast_value").cast(warehouse.PRICE).alias("forecast_value"),
        F.col("lower_bound").cast(warehouse.PRICE).alias("lower_bound"),
        F.col("upper_bound").cast(warehouse.PRICE).alias("upper_bound"),
        F.lit(run_date).cast("date").alias("run_date"),
    )
    store = _replace_model(spark, wh, base_dir, rows, "ARIMA")
    return store.filter(F.col("model_name") == "ARIMA")


# ---------------------------------------------------------------- backtests


def backtest_results(spark: SparkSession, base_dir: str, panel: DataFrame | None = None, horizon: int = 30) -> DataFrame:
    """Per (ticker, fold): the refitted ARIMA and the last-value baseline, scored."""
    series = materialize(_weekday_series(spark, base_dir, panel))
    tests = backtest.test_rows(series, horizon=horizon)
    folds = tests.select("ticker", "fold", "cut").distinct()
    numbered = backtest.numbered_series(series)
    training = numbered.join(folds, "ticker").filter(F.col("rn") <= F.col("cut")).select("ticker", "fold", "date", "adj_close")
    paths = modeling.forecast_paths(training, horizon, keys=("ticker", "fold"))
    scored = tests.join(paths.select("ticker", "fold", "step", "mean_log", "p", "q"), ["ticker", "fold", "step"], "left")
    actual = F.col("actual")
    model_pred = F.exp("mean_log")
    model_err = actual - model_pred
    naive_err = actual - F.col("forecast")
    per = scored.groupBy("ticker", "fold", "cutoff_date").agg(
        F.first(modeling.order_text(), ignorenulls=True).alias("order"),
        F.sqrt(F.avg(model_err * model_err)).alias("model_rmse"),
        F.sqrt(F.avg(naive_err * naive_err)).alias("naive_rmse"),
        (100 * F.avg(F.abs(F.try_divide(model_err, actual)))).alias("model_mape"),
        (100 * F.avg(F.abs(F.try_divide(naive_err, actual)))).alias("naive_mape"),
    )
    return per.select(
        "ticker",
        "cutoff_date",
        "order",
        "model_rmse",
        "naive_rmse",
        "model_mape",
        "naive_mape",
        backtest.skill(F.col("model_rmse"), F.col("naive_rmse")).alias("skill_vs_naive"),
    )


def backtest_arima_job(spark: SparkSession, base_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Run the walk-forward backtest on the gated watchlist panel and publish it.

    Series with no usable fold are written beside the results.
    """
    wh = Warehouse.resolve(spark, warehouse_root)
    panel = materialize(inputs.clean_prices(spark, base_dir, "watchlist"))
    failed = gate_failures(panel)
    if failed:
        raise GateFailure("the backtest needs a gated panel; failed gates: " + ", ".join(failed))
    results = backtest_results(spark, base_dir, panel)
    series = calendars.resample_business_days(panel).select("ticker").distinct()
    unusable = series.join(results.select("ticker").distinct(), "ticker", "left_anti")
    folder = wh.backtests.publish(spark, {"backtest_results": results, "series_without_folds": unusable})
    return spark.read.parquet(f"{folder}/backtest_results")


def _published_backtest(spark: SparkSession, base_dir: str, warehouse_root: str | None) -> DataFrame:
    """The warehouse's newest backtest; without one, the backtest is run and published."""
    published = Warehouse(warehouse_root).backtests.read(spark, "backtest_results") if warehouse_root else None
    return published if published is not None else backtest_arima_job(spark, base_dir, warehouse_root)


def backtest_summary(spark: SparkSession, base_dir: str, warehouse_root: str | None = None) -> DataFrame:
    return backtest.backtest_summary(_published_backtest(spark, base_dir, warehouse_root))


def backtest_overall(spark: SparkSession, base_dir: str, warehouse_root: str | None = None) -> DataFrame:
    return backtest.backtest_overall(_published_backtest(spark, base_dir, warehouse_root))


# ---------------------------------------------------------- feature tables


def build_feature_table(spark: SparkSession, base_dir: str, universe="watchlist", warehouse_root: str | None = None) -> DataFrame:
    """Write the feature table of a universe (replacing the previous one); returns it."""
    wh = Warehouse.resolve(spark, warehouse_root)
    table = features.feature_table(inputs.clean_prices(spark, base_dir, universe))
    folder = wh.features.publish(spark, {"feature_table": table}, key=str(universe))
    return spark.read.parquet(f"{folder}/feature_table")


def universe_feature_table(spark: SparkSession, base_dir: str, warehouse_root: str | None = None) -> DataFrame:
    return build_feature_table(spark, base_dir, "all", warehouse_root)


# ------------------------------------------------------------------ exports

CSV_OPTIONS = {
    "header": "true",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


def export_csv(spark: SparkSession, df: DataFrame, name: str, warehouse_root: str) -> str:
    """Publish ``df`` as CSV with a header; the newest commit replaces earlier exports.

    Returns the folder that holds only this export's CSV files. Doubles are
    written by Spark's shortest round-trip representation.
    """
    wh = Warehouse(warehouse_root)
    staged = wh.exports.stage(spark, {name: df}, key=name, fmt="csv", options=CSV_OPTIONS)
    wh.exports.commit(spark, staged)
    return f"{staged[2]}/{name}"


def read_prices_csv(spark: SparkSession, folder: str | list[str], schema=tables.PANEL) -> DataFrame:
    """Read a price CSV under the declared schema; a malformed row fails the read."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .option("dateFormat", "yyyy-MM-dd")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(folder)
    )


def latest_export(spark: SparkSession, name: str, warehouse_root: str) -> str:
    head = Warehouse(warehouse_root).exports.latest(spark, key=name)
    if head is None:
        raise ValueError(f"nothing exported as {name!r}")
    return f"{head[1]}/{name}"


EXPORTS = {
    "clean_prices": lambda spark, base_dir, root: inputs.clean_prices(spark, base_dir).orderBy("ticker", "date"),
    "feature_table": lambda spark, base_dir, root: build_feature_table(spark, base_dir, warehouse_root=root).orderBy("ticker", "date"),
    "backtest": lambda spark, base_dir, root: backtest_arima_job(spark, base_dir, root).orderBy("ticker", "cutoff_date"),
}


def export_table(
    spark: SparkSession, base_dir: str, table: str = "clean_prices", folder: str | None = None, warehouse_root: str | None = None
) -> DataFrame:
    """Export a table of ``EXPORTS`` as CSV files in ``folder`` and read them back with its schema.

    The new files take the places of the table's previous export. The order is
    a range-partitioned sort, so the files come out in order without
    funnelling rows through one task.
    """
    wh = Warehouse.resolve(spark, warehouse_root)
    rows = EXPORTS[table](spark, base_dir, wh.root)
    files = replace_csv_files(rows, table, folder or f"{wh.root}/csv", CSV_OPTIONS)
    return read_prices_csv(spark, files, rows.schema)


def scan_prices_csv(spark: SparkSession, base_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Read the newest clean-panel export, exporting first when there is none."""
    wh = Warehouse.resolve(spark, warehouse_root)
    if wh.exports.latest(spark, key="clean_prices") is None:
        export_csv(spark, inputs.clean_prices(spark, base_dir), "clean_prices", wh.root)
    return read_prices_csv(spark, latest_export(spark, "clean_prices", wh.root))
