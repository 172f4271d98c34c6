"""CSV exports that replace each other, dated downloads, and reads of published tables."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

import pytest
from builders import panel, raw, watchlist
from conftest import ROOT, data_dir

from quotewise.operators import cleaning, warehouse
from quotewise.plans import analytics, jobs
from quotewise.sources.csv_files import replace_csv_files
from quotewise.sources.raw_files import newest_download


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_every_table_exports_and_comes_back(spark, tmp_path):
    base, folder = data_dir("sf0.001"), str(tmp_path / "exports")
    os.mkdir(folder)
    (tmp_path / "exports" / "notes.csv").write_text("mine")
    (tmp_path / "exports" / "clean_prices-old.csv").write_text("mine too")
    wh = str(tmp_path / "wh")
    assert rows(jobs.export_table(spark, base, "clean_prices", folder, wh)) == rows(analytics.clean_prices(spark, base))
    features = jobs.export_table(spark, base, "feature_table", folder, wh)
    assert rows(features) == rows(analytics.feature_table(spark, base)) and features.count() > 0
    tests = jobs.export_table(spark, base, "backtest", folder, wh)
    assert rows(tests) == rows(jobs.Warehouse(wh).backtests.read(spark, "backtest_results")) and tests.count() > 0
    assert jobs.backtest_overall(spark, base, wh).first().folds == tests.count()  # read, not run again
    names = set(os.listdir(folder))
    assert {n.split("-")[0] for n in names if not n.startswith(".")} == {"notes.csv", "clean_prices", "feature_table", "backtest"}
    assert (tmp_path / "exports" / "notes.csv").read_text() == "mine"
    assert (tmp_path / "exports" / "clean_prices-old.csv").read_text() == "mine too"


def test_a_smaller_export_replaces_a_larger_one(spark, tmp_path):
    folder = str(tmp_path)
    many = spark.range(100).repartition(5)
    replace_csv_files(many, "t", folder, jobs.CSV_OPTIONS)
    files = replace_csv_files(spark.range(3).coalesce(1), "t", folder, jobs.CSV_OPTIONS)
    assert sorted(f for f in os.listdir(folder) if f.endswith(".csv")) == [f"t-{k:05d}.csv" for k in range(5)]
    for name in os.listdir(folder):
        if name.endswith(".csv"):
            assert (tmp_path / name).read_text().splitlines()[0] == "id"
    assert sorted(r.id for r in spark.read.csv(folder, header=True, schema="id long").collect()) == [0, 1, 2] and len(files) == 5


def test_the_newest_download_is_chosen_by_name(spark, tmp_path):
    head = "Date,Ticker,Open,High,Low,Close,Adj Close,Volume\n"
    (tmp_path / "prices_raw_20240105.csv").write_text(head + "2024-01-02,A ,1,1,1,1,2,5\n2024-01-02,A ,1,1,1,1,3,5\n2024-01-03,A ,,,,,4.5,\n")
    (tmp_path / "prices_raw_20231231.csv").write_text("not,a\nprice,file\n")
    (tmp_path / "prices_raw_99999999.csv.bak").write_text("")
    found = cleaning.clean_panel(newest_download(spark, str(tmp_path))).orderBy("date").collect()
    assert [(r.ticker, r.adj_close, r.volume) for r in found] == [("A ", 2.0, 5), ("A ", 4.5, 0)]
    with pytest.raises(FileNotFoundError):
        newest_download(spark, str(tmp_path / "none"))


def test_published_tables_are_found_by_name(spark, tmp_path):
    base, wh = data_dir("sf0.001"), str(tmp_path)
    assert jobs.scan_warehouse_table(spark, base, warehouse_root=wh).count() == 10
    jobs.load_star_schema(spark, base, wh)
    assert jobs.scan_warehouse_table(spark, base, "dim_date", ("year",), wh).columns == ["year"]
    assert jobs.scan_warehouse_table(spark, base, "fact_daily_prices", ("volume", "ticker_key"), wh).columns == ["volume", "ticker_key"]
    for unknown in ("fact_forecasts", "no_such_table"):
        with pytest.raises(ValueError):
            jobs.scan_warehouse_table(spark, base, unknown, ("ticker_key",), wh)


def test_dropped_rows_are_reported(spark, tmp_path):
    base, wh = data_dir("sf0.001"), str(tmp_path)
    keyed = jobs.attach_surrogate_keys(spark, base, wh)
    dropped = jobs.Warehouse(wh).dropped_rows.read(spark, "dropped_rows")
    assert keyed.count() + sum(r.dropped_rows for r in dropped.collect()) == analytics.clean_prices(spark, base).count()
    small = warehouse.attach_surrogate_keys(panel(spark, "B", [1.0, 2.0]), warehouse.dim_ticker_from_watchlist(watchlist(spark, ["A"])))[1]
    assert rows(small) == [("B", 2)]


def test_a_session_without_a_checkpoint_folder_gets_one(tmp_path):
    code = f"""
        import sys
        sys.path.insert(0, {ROOT!r})
        from pyspark.sql import SparkSession
        from quotewise import session
        spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
        folder = session.ensure_checkpoint_dir(spark, {str(tmp_path)!r})
        assert session.materialize(spark.range(3)).count() == 3 and {str(tmp_path)!r} in folder
    """
    plain = os.environ | {"SPARK_CONF_DIR": str(tmp_path)}  # no defaults of this machine
    subprocess.run([sys.executable, "-c", textwrap.dedent(code)], check=True, cwd=tmp_path, env=plain, timeout=300)


def test_raw_rows_clean_alike_from_a_download(spark, tmp_path):
    quotes = raw(spark, [{"date": "2024-01-02", "ticker": "A", "adj_close": 1.1}, {"date": "2024-01-03", "ticker": "A", "adj_close": 0.1 + 0.2}])
    lines = [f"{r.quote_date},{r.ticker},{r.open_price!r},{r.high_price!r},{r.low_price!r},{r.close_price!r},{r.adj_close!r},{r.volume!r}" for r in quotes.collect()]
    (tmp_path / "prices_raw_20240105.csv").write_text("Date,Ticker,Open,High,Low,Close,Adj Close,Volume\n" + "\n".join(lines) + "\n")
    assert rows(analytics.clean_latest_raw_file(spark, str(tmp_path))) == rows(cleaning.clean_panel(quotes))
