"""quotewise: daily market-price analytics as Spark DataFrame jobs.

The package turns vendor price quotes into a clean, validated daily panel,
publishes it as a star schema, derives technical and risk measures, and fits
and backtests ARIMA forecasts for many series at once.

Layout:
    sources    declared schemas, table readers, raw snapshot store, CSV export
    functions  reusable column expressions and distributed ranking helpers
    operators  DataFrame -> DataFrame building blocks (cleaning, features, risk...)
    models     NumPy kernels (ARIMA, ADF, EMA) run per series inside applyInPandas
    plans      table-level jobs taking (spark, base_dir): what a scheduler runs
    streaming  Structured Streaming versions of the raw-quote monitors
"""

__version__ = "0.1.0"
