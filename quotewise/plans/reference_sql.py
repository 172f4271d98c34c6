"""Reference SQL (DuckDB dialect) stating what the panel queries return.

Each constant computes one query over the landed tables, registered as views
under their table names. The tests run the Spark jobs and these statements
on the same files and compare the results. Queries whose results rest on a
numerical optimiser (ARIMA, ADF), on Python recursions (EMA) or on writes
are tested in other ways and have no entry here.
"""

from __future__ import annotations


def _panel_cte(universe_filter: str = "", strict: bool = False) -> str:
    """CTEs ending in ``panel``: the clean daily panel of the newest snapshot."""
    if strict:
        kept = """
kept AS (
  SELECT * FROM firsts
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND adj_close IS NOT NULL
),"""
    else:
        kept = """
filled AS (
  SELECT date, ticker,
    last_value(open IGNORE NULLS) OVER w AS open,
    last_value(high IGNORE NULLS) OVER w AS high,
    last_value(low IGNORE NULLS) OVER w AS low,
    last_value(close IGNORE NULLS) OVER w AS close,
    last_value(adj_close IGNORE NULLS) OVER w AS adj_close,
    volume
  FROM firsts
  WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
kept AS (SELECT * FROM filled WHERE adj_close IS NOT NULL),"""
    return f"""
WITH snap AS (
  SELECT * FROM raw_quotes
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM raw_quotes) {universe_filter}
),
norm AS (
  SELECT quote_date AS date, ticker,
    CASE WHEN isnan(open_price) THEN NULL ELSE open_price END AS open,
    CASE WHEN isnan(high_price) THEN NULL ELSE high_price END AS high,
    CASE WHEN isnan(low_price) THEN NULL ELSE low_price END AS low,
    CASE WHEN isnan(close_price) THEN NULL ELSE close_price END AS close,
    CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
    CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
    ingest_seq
  FROM snap
),
bars AS (
  SELECT * FROM norm
  WHERE open IS NOT NULL OR high IS NOT NULL OR low IS NOT NULL OR close IS NOT NULL OR adj_close IS NOT NULL
),
firsts AS (
  SELECT * FROM bars
  QUALIFY row_number() OVER (PARTITION BY date, ticker ORDER BY ingest_seq) = 1
),{kept}
panel AS (
  SELECT date, ticker, open, high, low, close, adj_close,
    CAST(trunc(coalesce(volume, 0)) AS BIGINT) AS volume,
    CASE WHEN adj_close > 0 AND lag(adj_close) OVER s > 0
         THEN ln(adj_close / lag(adj_close) OVER s) END AS daily_return
  FROM kept
  WINDOW s AS (PARTITION BY ticker ORDER BY date)
)"""


WATCHLIST_FILTER = "AND ticker IN (SELECT ticker FROM watchlist)"
CLEAN_PANEL = _panel_cte()
WATCHLIST_PANEL = _panel_cte(WATCHLIST_FILTER)

READ_LATEST_SNAPSHOT_SQL = """
SELECT * FROM raw_quotes WHERE snapshot_date = (SELECT max(snapshot_date) FROM raw_quotes)
"""

SELECT_UNIVERSE_SQL = """
SELECT * FROM raw_quotes
WHERE quote_date >= DATE '2018-01-01' AND ticker IN (SELECT ticker FROM watchlist)
"""

CLEAN_PRICES_SQL = CLEAN_PANEL + "\nSELECT * FROM panel"

CLEAN_PRICES_STRICT_SQL = _panel_cte(strict=True) + "\nSELECT * FROM panel"

COUNT_DUPLICATES_SQL = """
SELECT snapshot_date, sum(c) AS rows, sum(c - 1) AS duplicate_rows
FROM (SELECT snapshot_date, quote_date, ticker, count(*) AS c FROM raw_quotes GROUP BY ALL)
GROUP BY snapshot_date
"""

PROFILE_COLUMNS_SQL = """
SELECT column_name, data_type, total - nulls AS non_null, nulls FROM (
  SELECT 'quote_date' AS column_name, 'date' AS data_type, count(*) AS total, count(*) - count(quote_date) AS nulls FROM raw_quotes
  UNION ALL SELECT 'ticker', 'string', count(*), count(*) - count(ticker) FROM raw_quotes
  UNION ALL SELECT 'open_price', 'double', count(*), count(*) FILTER (WHERE open_price IS NULL OR isnan(open_price)) FROM raw_quotes
  UNION ALL SELECT 'high_price', 'double', count(*), count(*) FILTER (WHERE high_price IS NULL OR isnan(high_price)) FROM raw_quotes
  UNION ALL SELECT 'low_price', 'double', count(*), count(*) FILTER (WHERE low_price IS NULL OR isnan(low_price)) FROM raw_quotes
  UNION ALL SELECT 'close_price', 'double', count(*), count(*) FILTER (WHERE close_price IS NULL OR isnan(close_price)) FROM raw_quotes
  UNION ALL SELECT 'adj_close', 'double', count(*), count(*) FILTER (WHERE adj_close IS NULL OR isnan(adj_close)) FROM raw_quotes
  UNION ALL SELECT 'volume', 'double', count(*), count(*) FILTER (WHERE volume IS NULL OR isnan(volume)) FROM raw_quotes
  UNION ALL SELECT 'ingest_seq', 'bigint', count(*), count(*) - count(ingest_seq) FROM raw_quotes
  UNION ALL SELECT 'snapshot_date', 'date', count(*), count(*) - count(snapshot_date) FROM raw_quotes
  UNION ALL SELECT 'batch_id', 'bigint', count(*), count(*) - count(batch_id) FROM raw_quotes
)
"""

COUNT_ZERO_VOLUME_SQL = CLEAN_PANEL + """
SELECT ticker, count(*) AS rows, count(*) FILTER (WHERE volume = 0) AS zero_volume_rows FROM panel GROUP BY ticker
"""

TICKER_COVERAGE_SQL = CLEAN_PANEL + """
SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS rows FROM panel GROUP BY ticker
"""

DATASET_SUMMARY_SQL = CLEAN_PANEL + """
SELECT 'raw' AS dataset, snapshot_date, count(*) AS rows, count(DISTINCT ticker) AS tickers
FROM raw_quotes GROUP BY snapshot_date
UNION ALL
SELECT 'clean', (SELECT max(snapshot_date) FROM raw_quotes), count(*), count(DISTINCT ticker) FROM panel
"""

VALIDATE_PRICES_SQL = WATCHLIST_PANEL + """,
m AS (
  SELECT
    (count(*) - (SELECT count(*) FROM (SELECT DISTINCT date, ticker FROM panel)))::DOUBLE AS unique_grain,
    count(*) FILTER (WHERE adj_close IS NULL)::DOUBLE AS no_null_price,
    count(*) FILTER (WHERE adj_close <= 0)::DOUBLE AS positive_price,
    count(DISTINCT ticker)::DOUBLE AS ticker_count,
    max(abs(daily_return)) AS max_abs_return
  FROM panel
)
SELECT 'unique_grain' AS "check", unique_grain AS observed, unique_grain = 0 AS passed FROM m
UNION ALL SELECT 'no_null_price', no_null_price, no_null_price = 0 FROM m
UNION ALL SELECT 'positive_price', positive_price, positive_price = 0 FROM m
UNION ALL SELECT 'ticker_count', ticker_count, ticker_count = 10 FROM m
UNION ALL SELECT 'max_abs_return', max_abs_return, coalesce(max_abs_return < 0.5, false) FROM m
"""

DRAWDOWN_SQL = CLEAN_PANEL + """
SELECT ticker, date,
  max(adj_close) OVER w AS running_peak,
  CASE WHEN max(adj_close) OVER w = 0 THEN NULL ELSE adj_close / max(adj_close) OVER w - 1 END AS drawdown
FROM panel
WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

MAX_DRAWDOWN_SQL = CLEAN_PANEL + """,
dd AS (
  SELECT ticker,
    CASE WHEN max(adj_close) OVER w = 0 THEN NULL ELSE adj_close / max(adj_close) OVER w - 1 END AS drawdown
  FROM panel
  WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT ticker, round_even(min(drawdown) * 100, 1) AS max_drawdown_pct FROM dd GROUP BY ticker
"""

REBASED_INDEX_SQL = CLEAN_PANEL + """
SELECT ticker, date,
  CASE WHEN first_value(adj_close) OVER w = 0 THEN NULL ELSE adj_close / first_value(adj_close) OVER w * 100 END AS rebased
FROM panel
WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

CUMULATIVE_RETURN_RANK_SQL = CLEAN_PANEL + """,
c AS (
  SELECT ticker,
    CASE WHEN arg_min(adj_close, date) = 0 THEN NULL
         ELSE arg_max(adj_close, date) / arg_min(adj_close, date) * 100 - 100 END AS cumulative_return_pct
  FROM panel GROUP BY ticker
)
SELECT ticker, cumulative_return_pct,
  CASE WHEN cumulative_return_pct IS NULL THEN NULL
       ELSE 1 + (SELECT count(*) FROM c c2 WHERE c2.cumulative_return_pct > c.cumulative_return_pct) END::INT AS rank
FROM c
"""

RETURN_LAGS_SQL = CLEAN_PANEL + """
SELECT ticker, date,
  lag(daily_return, 1) OVER w AS return_lag_1,
  lag(daily_return, 5) OVER w AS return_lag_5,
  lag(daily_return, 10) OVER w AS return_lag_10
FROM panel WINDOW w AS (PARTITION BY ticker ORDER BY date)
"""

MOVING_AVERAGES_SQL = CLEAN_PANEL + """,
m AS (
  SELECT ticker, date, adj_close,
    CASE WHEN count(adj_close) OVER w10 = 10 THEN avg(adj_close) OVER w10 END AS ma_10,
    CASE WHEN count(adj_close) OVER w30 = 30 THEN avg(adj_close) OVER w30 END AS ma_30
  FROM panel
  WINDOW w10 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
         w30 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
)
SELECT ticker, date, ma_10, ma_30, CASE WHEN ma_30 = 0 THEN NULL ELSE adj_close / ma_30 - 1 END AS dist_ma30_pct FROM m
"""

ANNUALIZED_VOLATILITY_SQL = CLEAN_PANEL + """
SELECT ticker, date,
  CASE WHEN count(daily_return) OVER w = 30 THEN stddev_samp(daily_return) OVER w * sqrt(252) END AS vol_30
FROM panel
WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""

RSI_SQL = CLEAN_PANEL + """,
d AS (SELECT ticker, date, adj_close - lag(adj_close) OVER (PARTITION BY ticker ORDER BY date) AS delta FROM panel),
g AS (
  SELECT ticker, date,
    count(delta) OVER w AS n,
    avg(CASE WHEN delta IS NOT NULL THEN greatest(delta, 0) END) OVER w AS gain,
    avg(CASE WHEN delta IS NOT NULL THEN greatest(-delta, 0) END) OVER w AS loss
  FROM d WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)
SELECT ticker, date,
  CASE WHEN n = 14 THEN
    CASE WHEN loss > 0 THEN 100 - 100 / (1 + gain / loss) WHEN gain > 0 THEN 100.0 END
  END AS rsi_14
FROM g
"""

BOLLINGER_POSITION_SQL = CLEAN_PANEL + """,
b AS (
  SELECT ticker, date, adj_close,
    CASE WHEN count(adj_close) OVER w = 20 THEN avg(adj_close) OVER w END AS m,
    CASE WHEN count(adj_close) OVER w = 20 THEN stddev_samp(adj_close) OVER w END AS s
  FROM panel WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT ticker, date, CASE WHEN s = 0 THEN NULL ELSE (adj_close - (m - 2 * s)) / (4 * s) END AS boll_pos FROM b
"""

CALENDAR_LABEL_SQL = CLEAN_PANEL + """
SELECT ticker, date, month(date)::INT AS month, (isodow(date) - 1)::INT AS day_of_week,
  lead(daily_return) OVER (PARTITION BY ticker ORDER BY date) AS target_next_return
FROM panel
"""

EXCESS_KURTOSIS_SQL = CLEAN_PANEL + """,
k AS (
  SELECT ticker, count(daily_return) AS n, var_pop(daily_return) AS v, kurtosis(daily_return) AS kurt
  FROM panel GROUP BY ticker
)
SELECT ticker, n, CASE WHEN n < 4 THEN NULL WHEN v = 0 THEN 0.0 ELSE kurt END AS excess_kurtosis FROM k
"""

RISK_PROFILE_SQL = CLEAN_PANEL + """,
w AS (
  SELECT *,
    CASE WHEN count(daily_return) OVER w30 = 30 THEN stddev_samp(daily_return) OVER w30 * sqrt(252) END AS vol_30,
    CASE WHEN max(adj_close) OVER wall = 0 THEN NULL ELSE adj_close / max(adj_close) OVER wall - 1 END AS dd
  FROM panel
  WINDOW w30 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
         wall AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT ticker, count(*) AS rows, min(date) AS first_date, max(date) AS last_date,
  CASE WHEN arg_min(adj_close, date) = 0 THEN NULL
       ELSE arg_max(adj_close, date) / arg_min(adj_close, date) * 100 - 100 END AS cumulative_return_pct,
  round_even(min(dd) * 100, 1) AS max_drawdown_pct,
  arg_max(vol_30, date) AS latest_vol,
  CASE WHEN count(daily_return) < 4 THEN NULL WHEN var_pop(daily_return) = 0 THEN 0.0 ELSE kurtosis(daily_return) END AS excess_kurtosis,
  max(abs(daily_return)) AS max_abs_return
FROM w GROUP BY ticker
"""

VOLATILITY_REGIME_SQL = CLEAN_PANEL + """,
v AS (
  SELECT ticker, date,
    CASE WHEN count(daily_return) OVER w = 30 THEN stddev_samp(daily_return) OVER w * sqrt(252) END AS vol_30
  FROM panel WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
),
r AS (SELECT ticker, arg_max(vol_30, date) AS latest_vol, median(vol_30) AS median_vol FROM v GROUP BY ticker)
SELECT ticker, latest_vol, median_vol, latest_vol > median_vol AS above_median FROM r
"""

BENCHMARK_CORRELATION_SQL = CLEAN_PANEL + """,
r AS (SELECT ticker, date, daily_return AS x FROM panel WHERE daily_return IS NOT NULL),
b AS (SELECT date, x AS y FROM r WHERE ticker = 'XCMP'),
s AS (
  SELECT r.ticker, count(*) AS n, regr_sxy(b.y, r.x) AS sxy, regr_sxx(b.y, r.x) AS sxx, regr_syy(b.y, r.x) AS syy
  FROM r JOIN b USING (date) WHERE r.ticker <> 'XCMP' GROUP BY r.ticker
)
SELECT t.ticker, coalesce(s.n, 0) AS n_dates,
  CASE WHEN s.n >= 2 AND s.sxx * s.syy > 0 THEN s.sxy / sqrt(s.sxx * s.syy) END AS correlation
FROM (SELECT DISTINCT ticker FROM panel WHERE ticker <> 'XCMP') t LEFT JOIN s USING (ticker)
"""

RETURN_CORRELATION_SQL = WATCHLIST_PANEL + """,
r AS (SELECT ticker, date, daily_return AS x FROM panel WHERE daily_return IS NOT NULL),
t AS (SELECT DISTINCT ticker FROM panel),
s AS (
  SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS n,
    regr_sxy(b.x, a.x) AS sxy, regr_sxx(b.x, a.x) AS sxx, regr_syy(b.x, a.x) AS syy
  FROM r a JOIN r b ON a.date = b.date AND a.ticker <> b.ticker GROUP BY ALL
)
SELECT ta.ticker AS ticker_a, tb.ticker AS ticker_b, coalesce(s.n, 0) AS n_dates,
  CASE WHEN s.n >= 2 AND s.sxx * s.syy > 0 THEN s.sxy / sqrt(s.sxx * s.syy) END AS correlation
FROM t ta JOIN t tb ON ta.ticker <> tb.ticker
LEFT JOIN s ON s.ticker_a = ta.ticker AND s.ticker_b = tb.ticker
"""

VALUE_AND_DOWNSIDE_SQL = WATCHLIST_PANEL + """,
dd AS (
  SELECT ticker, date, adj_close,
    CASE WHEN max(adj_close) OVER w = 0 THEN NULL ELSE adj_close / max(adj_close) OVER w - 1 END AS drawdown
  FROM panel WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
c AS (
  SELECT ticker,
    CASE WHEN arg_min(adj_close, date) = 0 THEN NULL
         ELSE arg_max(adj_close, date) / arg_min(adj_close, date) * 100 - 100 END AS cumulative_return_pct,
    round_even(min(drawdown) * 100, 1) AS max_drawdown_pct
  FROM dd GROUP BY ticker
)
SELECT ticker, cumulative_return_pct, max_drawdown_pct,
  CASE WHEN cumulative_return_pct IS NULL THEN NULL
       ELSE 1 + (SELECT count(*) FROM c c2 WHERE c2.cumulative_return_pct > c.cumulative_return_pct) END::INT AS rank
FROM c
"""

RANK_BY_METRIC_SQL = CLEAN_PANEL + """,
k AS (
  SELECT ticker, CASE WHEN count(daily_return) < 4 THEN NULL WHEN var_pop(daily_return) = 0 THEN 0.0
                      ELSE kurtosis(daily_return) END AS value
  FROM panel GROUP BY ticker
)
SELECT ticker, value, row_number() OVER (ORDER BY value DESC NULLS LAST, ticker)::INT AS position FROM k
"""

DESCRIBE_PRICES_SQL = CLEAN_PANEL + """,
l AS (
  SELECT 'open' AS column_name, open AS v FROM panel UNION ALL SELECT 'high', high FROM panel
  UNION ALL SELECT 'low', low FROM panel UNION ALL SELECT 'close', close FROM panel
  UNION ALL SELECT 'adj_close', adj_close FROM panel UNION ALL SELECT 'volume', volume::DOUBLE FROM panel
  UNION ALL SELECT 'daily_return', daily_return FROM panel
)
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM l WHERE v IS NOT NULL GROUP BY column_name
"""

RESAMPLE_BUSINESS_DAYS_SQL = CLEAN_PANEL + """,
wd AS (SELECT ticker, date, adj_close FROM panel WHERE isodow(date) <= 5),
span AS (SELECT ticker, min(date) AS lo, max(date) AS hi FROM wd GROUP BY ticker),
grid AS (
  SELECT ticker, CAST(g AS DATE) AS date FROM span, generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 1 DAY) AS t(g)
  WHERE isodow(CAST(g AS DATE)) <= 5
)
SELECT g.ticker, g.date,
  last_value(wd.adj_close IGNORE NULLS) OVER (PARTITION BY g.ticker ORDER BY g.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS adj_close,
  wd.date IS NULL AS filled
FROM grid g LEFT JOIN wd ON g.ticker = wd.ticker AND g.date = wd.date
"""

FUTURE_BUSINESS_DAYS_SQL = CLEAN_PANEL + """,
last AS (SELECT ticker, max(date) AS d FROM panel GROUP BY ticker),
c AS (
  SELECT ticker, CAST(g AS DATE) AS date FROM last, generate_series(d::TIMESTAMP + INTERVAL 1 DAY, d::TIMESTAMP + INTERVAL 60 DAY, INTERVAL 1 DAY) AS t(g)
  WHERE isodow(CAST(g AS DATE)) <= 5
)
SELECT ticker, step::INT AS step, date FROM (
  SELECT ticker, date, row_number() OVER (PARTITION BY ticker ORDER BY date) AS step FROM c
) WHERE step <= 30
"""

FUTURE_SESSIONS_SQL = CLEAN_PANEL + """,
last AS (SELECT ticker, max(date) AS d FROM panel GROUP BY ticker),
closed AS (SELECT DISTINCT holiday_date FROM market_holidays WHERE market = 'XEXA'),
c AS (
  SELECT ticker, CAST(g AS DATE) AS date FROM last, generate_series(d::TIMESTAMP + INTERVAL 1 DAY, d::TIMESTAMP + INTERVAL 120 DAY, INTERVAL 1 DAY) AS t(g)
  WHERE isodow(CAST(g AS DATE)) <= 5 AND CAST(g AS DATE) NOT IN (SELECT holiday_date FROM closed)
)
SELECT ticker, step::INT AS step, date FROM (
  SELECT ticker, date, row_number() OVER (PARTITION BY ticker ORDER BY date) AS step FROM c
) WHERE step <= 30
"""


_WEEKDAY_GRID = """,
wd AS (SELECT ticker, date, adj_close FROM panel WHERE isodow(date) <= 5),
span AS (SELECT ticker, min(date) AS lo, max(date) AS hi FROM wd GROUP BY ticker),
grid AS (
  SELECT span.ticker, CAST(t.g AS DATE) AS date
  FROM span CROSS JOIN LATERAL generate_series(span.lo::TIMESTAMP, span.hi::TIMESTAMP, INTERVAL 1 DAY) AS t(g)
  WHERE isodow(CAST(t.g AS DATE)) <= 5
),
wfill AS (
  SELECT g.ticker, g.date,
    last_value(wd.adj_close IGNORE NULLS) OVER (PARTITION BY g.ticker ORDER BY g.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p
  FROM grid g LEFT JOIN wd ON g.ticker = wd.ticker AND g.date = wd.date
),
num AS (
  SELECT ticker, date, p,
    row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn,
    count(*) OVER (PARTITION BY ticker) AS n,
    lead(date, 1) OVER (PARTITION BY ticker ORDER BY date) AS test_start,
    lead(date, 30) OVER (PARTITION BY ticker ORDER BY date) AS test_end
  FROM wfill
)"""

WALK_FORWARD_FOLDS_SQL = CLEAN_PANEL + _WEEKDAY_GRID + """
SELECT ticker, ((n - 30 - rn) // 100)::INT AS fold, rn::INT AS cut, date AS cutoff_date, test_start, test_end
FROM num
WHERE n - 30 - rn >= 0 AND (n - 30 - rn) % 100 = 0 AND (n - 30 - rn) // 100 < 5 AND rn >= 100
"""

NAIVE_FORECAST_ERRORS_SQL = CLEAN_PANEL + _WEEKDAY_GRID + """,
cuts AS (
  SELECT ticker, ((n - 30 - rn) // 100) AS fold, rn AS cut, date AS cutoff_date, p AS forecast
  FROM num
  WHERE n - 30 - rn >= 0 AND (n - 30 - rn) % 100 = 0 AND (n - 30 - rn) // 100 < 5 AND rn >= 100
),
pairs AS (
  SELECT c.ticker, c.fold, c.cutoff_date, t.p AS actual, c.forecast
  FROM cuts c JOIN num t ON t.ticker = c.ticker AND t.rn > c.cut AND t.rn <= c.cut + 30
)
SELECT ticker, fold::INT AS fold, cutoff_date,
  avg(abs(actual - forecast)) AS mae,
  sqrt(avg((actual - forecast) * (actual - forecast))) AS rmse,
  CASE WHEN count(*) FILTER (WHERE actual = 0) = 0 THEN 100 * avg(abs((actual - forecast) / actual)) END AS mape
FROM pairs GROUP BY ALL
"""

NAIVE_FORECAST_SQL = CLEAN_PANEL + _WEEKDAY_GRID + """,
cuts AS (
  SELECT ticker, ((n - 30 - rn) // 100) AS fold, rn AS cut, p AS forecast
  FROM num
  WHERE n - 30 - rn >= 0 AND (n - 30 - rn) % 100 = 0 AND (n - 30 - rn) // 100 < 5 AND rn >= 100
)
SELECT c.ticker, c.fold::INT AS fold, (t.rn - c.cut)::INT AS step, t.date, t.p AS actual, c.forecast
FROM cuts c JOIN num t ON t.ticker = c.ticker AND t.rn > c.cut AND t.rn <= c.cut + 30
"""

CONCENTRATION_PAIRS_SQL = WATCHLIST_PANEL + """,
r AS (SELECT ticker, date, daily_return AS x FROM panel WHERE daily_return IS NOT NULL),
s AS (
  SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS n,
    regr_sxy(b.x, a.x) AS sxy, regr_sxx(b.x, a.x) AS sxx, regr_syy(b.x, a.x) AS syy
  FROM r a JOIN r b ON a.date = b.date AND a.ticker < b.ticker GROUP BY ALL
),
pairs AS (
  SELECT s.ticker_a, s.ticker_b, wa.sector AS sector_a, wb.sector AS sector_b,
    CASE WHEN s.n >= 2 AND s.sxx * s.syy > 0 THEN s.sxy / sqrt(s.sxx * s.syy) END AS correlation,
    CASE WHEN wa.sector = wb.sector THEN 'within' ELSE 'across' END AS scope
  FROM s JOIN watchlist wa ON wa.ticker = s.ticker_a JOIN watchlist wb ON wb.ticker = s.ticker_b
)
SELECT scope, rank::INT AS rank, ticker_a, ticker_b, sector_a, sector_b, correlation FROM (
  SELECT *, row_number() OVER (PARTITION BY scope ORDER BY correlation DESC, ticker_a, ticker_b) AS rank
  FROM pairs WHERE correlation IS NOT NULL
) WHERE rank <= 3
"""

SEASONAL_DECOMPOSITION_SQL = CLEAN_PANEL + """,
base AS (
  SELECT ticker, date, adj_close AS x,
    row_number() OVER (PARTITION BY ticker ORDER BY date) - 1 AS t,
    count(*) OVER (PARTITION BY ticker) AS n,
    min(adj_close) OVER (PARTITION BY ticker) AS lowest
  FROM panel
),
ok AS (SELECT * FROM base WHERE n >= 504 AND lowest > 0),
tr AS (
  SELECT *, (t % 252) AS phase,
    CASE WHEN t >= 126 AND t <= n - 1 - 126 THEN
      (avg(x) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 126 PRECEDING AND 125 FOLLOWING)
       + avg(x) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 125 PRECEDING AND 126 FOLLOWING)) / 2
    END AS trend
  FROM ok
),
ph AS (SELECT ticker, phase, avg(x / trend) AS pm FROM tr GROUP BY ticker, phase),
nm AS (SELECT ticker, avg(pm) AS norm FROM ph GROUP BY ticker)
SELECT tr.ticker, tr.date, tr.x AS observed, tr.trend, ph.pm / nm.norm AS seasonal,
  tr.x / (tr.trend * (ph.pm / nm.norm)) AS resid
FROM tr JOIN ph USING (ticker, phase) JOIN nm USING (ticker)
"""

_STAR = WATCHLIST_PANEL + """,
fact AS (
  SELECT CAST(strftime(p.date, '%Y%m%d') AS INTEGER) AS date_key, w.list_position::INT AS ticker_key,
    p.open::DECIMAL(12,4) AS open, p.high::DECIMAL(12,4) AS high, p.low::DECIMAL(12,4) AS low,
    p.close::DECIMAL(12,4) AS close, p.adj_close::DECIMAL(12,4) AS adj_close, p.volume,
    p.daily_return::DECIMAL(10,6) AS daily_return
  FROM panel p JOIN watchlist w ON p.ticker = w.ticker
),
dim_date AS (
  SELECT CAST(strftime(CAST(g AS DATE), '%Y%m%d') AS INTEGER) AS date_key, CAST(g AS DATE) AS full_date
  FROM generate_series(TIMESTAMP '2018-01-01', TIMESTAMP '2027-12-31', INTERVAL 1 DAY) AS t(g)
)"""

LOAD_STAR_SCHEMA_SQL = _STAR + "\nSELECT * FROM fact"

VW_PRICES_SQL = _STAR + """
SELECT d.full_date, year(d.full_date)::INT AS year, strftime(d.full_date, '%B') AS month_name,
  quarter(d.full_date)::INT AS quarter, w.ticker, w.company_name, w.sector,
  f.open, f.high, f.low, f.close, f.adj_close, f.volume, f.daily_return
FROM fact f JOIN dim_date d USING (date_key) JOIN watchlist w ON w.list_position = f.ticker_key
"""

VW_PRICE_ANALYTICS_SQL = _STAR + """
SELECT d.full_date, w.ticker, w.sector, f.adj_close, f.daily_return,
  lag(f.adj_close) OVER s AS prev_close,
  avg(f.adj_close) OVER s30 ::DOUBLE AS ma_30,
  stddev_samp(f.daily_return) OVER s30 ::DOUBLE AS vol_30,
  max(f.adj_close) OVER sall AS running_peak
FROM fact f JOIN dim_date d USING (date_key) JOIN watchlist w ON w.list_position = f.ticker_key
WINDOW s AS (PARTITION BY w.ticker ORDER BY d.full_date),
       s30 AS (PARTITION BY w.ticker ORDER BY d.full_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
       sall AS (PARTITION BY w.ticker ORDER BY d.full_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

FLAG_TRADING_DAYS_SQL = _STAR + """
SELECT d.date_key, d.full_date, year(d.full_date)::INT AS year, quarter(d.full_date)::INT AS quarter,
  month(d.full_date)::INT AS month, strftime(d.full_date, '%B') AS month_name, strftime(d.full_date, '%A') AS day_of_week,
  d.date_key IN (SELECT date_key FROM fact) AS is_trading_day,
  d.full_date = last_day(d.full_date) AS is_month_end
FROM dim_date d
"""

CLEAN_LATEST_SNAPSHOT_SQL = WATCHLIST_PANEL + "\nSELECT * FROM panel"

SEED_DIM_TICKER_SQL = """
SELECT list_position::INT AS ticker_key, ticker, company_name, sector, CAST(NULL AS VARCHAR) AS industry FROM watchlist
"""

_RAW_NON_EMPTY = """
WITH r AS (
  SELECT * FROM raw_quotes
  WHERE NOT ((open_price IS NULL OR isnan(open_price)) AND (high_price IS NULL OR isnan(high_price))
         AND (low_price IS NULL OR isnan(low_price)) AND (close_price IS NULL OR isnan(close_price))
         AND (adj_close IS NULL OR isnan(adj_close)))
)"""

STREAM_RAW_DEDUPE_SQL = _RAW_NON_EMPTY + """
SELECT quote_date, ticker, open_price, high_price, low_price, close_price, adj_close, volume, ingest_seq, snapshot_date, batch_id
FROM r QUALIFY row_number() OVER (PARTITION BY snapshot_date, quote_date, ticker ORDER BY ingest_seq) = 1
"""

STREAM_LATEST_BAR_SQL = _RAW_NON_EMPTY + """
SELECT quote_date, ticker, open_price, high_price, low_price, close_price, adj_close, volume, ingest_seq, snapshot_date, batch_id
FROM r QUALIFY row_number() OVER (PARTITION BY snapshot_date, ticker ORDER BY quote_date DESC, ingest_seq) = 1
"""

STREAM_TICKER_COVERAGE_SQL = _RAW_NON_EMPTY + """
SELECT snapshot_date, ticker, count(*) AS rows, min(quote_date) AS first_date, max(quote_date) AS last_date
FROM r GROUP BY snapshot_date, ticker
"""

STREAM_QUALITY_COUNTS_SQL = """
SELECT snapshot_date, count(*) AS rows,
  count(*) FILTER (WHERE (open_price IS NULL OR isnan(open_price)) AND (high_price IS NULL OR isnan(high_price))
      AND (low_price IS NULL OR isnan(low_price)) AND (close_price IS NULL OR isnan(close_price))
      AND (adj_close IS NULL OR isnan(adj_close))) AS empty_bars,
  count(*) FILTER (WHERE adj_close IS NULL OR isnan(adj_close)) AS missing_adj_close,
  count(*) FILTER (WHERE volume = 0) AS zero_volume,
  count(*) FILTER (WHERE isodow(quote_date) >= 6) AS weekend_rows,
  count(*) - count(DISTINCT (quote_date, ticker)) AS duplicate_rows
FROM raw_quotes GROUP BY snapshot_date
"""


DRAWDOWN_EPISODES_SQL = CLEAN_PANEL + """,
m AS (
  SELECT ticker, date, adj_close AS price, max(adj_close) OVER wall AS peak
  FROM panel WINDOW wall AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
e AS (
  SELECT *, sum(CASE WHEN price >= peak THEN 1 ELSE 0 END) OVER wall AS episode,
    CASE WHEN peak = 0 THEN NULL ELSE price / peak - 1 END AS dd
  FROM m WINDOW wall AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
g AS (
  SELECT ticker, episode, min(date) AS peak_date, arg_min(price, date) AS peak_price,
    min(dd) AS depth, count(*) AS rows
  FROM e GROUP BY ticker, episode
),
t AS (
  SELECT ticker, episode, date AS trough_date, price AS trough_price
  FROM e WHERE dd IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, episode ORDER BY dd, date) = 1
)
SELECT g.ticker, g.peak_date, g.peak_price, t.trough_date, t.trough_price,
  round_even(g.depth * 100, 2) AS max_drawdown_pct,
  lead(g.peak_date) OVER (PARTITION BY g.ticker ORDER BY g.episode) AS recovery_date, g.rows
FROM g LEFT JOIN t USING (ticker, episode)
QUALIFY g.depth <= -0.2
"""

SNAPSHOT_RESTATEMENTS_SQL = """
WITH p AS (
  SELECT snapshot_date, quote_date, ticker, ingest_seq,
    CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close
  FROM raw_quotes
  WHERE NOT ((open_price IS NULL OR isnan(open_price)) AND (high_price IS NULL OR isnan(high_price))
         AND (low_price IS NULL OR isnan(low_price)) AND (close_price IS NULL OR isnan(close_price))
         AND (adj_close IS NULL OR isnan(adj_close)))
),
f AS (
  SELECT snapshot_date, quote_date, ticker, adj_close FROM p
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, quote_date, ticker ORDER BY ingest_seq) = 1
),
l AS (
  SELECT ticker, quote_date, snapshot_date,
    lag(snapshot_date) OVER w AS previous_snapshot, lag(adj_close) OVER w AS previous_adj_close, adj_close
  FROM f WINDOW w AS (PARTITION BY ticker, quote_date ORDER BY snapshot_date)
)
SELECT *, CASE WHEN previous_adj_close > 0 THEN (adj_close / previous_adj_close - 1) * 100 END AS change_pct
FROM l WHERE previous_snapshot IS NOT NULL AND adj_close <> previous_adj_close
"""


CHECK_CONSTRAINTS_SQL = """
WITH s AS (SELECT * FROM securities), f AS (SELECT * FROM stored_forecasts),
dates AS (
  SELECT CAST(strftime(CAST(g AS DATE), '%Y%m%d') AS INTEGER) AS date_key
  FROM generate_series(TIMESTAMP '2018-01-01', TIMESTAMP '2027-12-31', INTERVAL 1 DAY) AS t(g)
)
SELECT 'dim_ticker' AS table_name, 'ticker_not_null' AS rule, count(*) FILTER (WHERE ticker IS NULL) AS violations FROM s
UNION ALL SELECT 'dim_ticker', 'ticker_unique', count(ticker) - count(DISTINCT ticker) FROM s
UNION ALL SELECT 'dim_ticker', 'ticker_length', count(*) FILTER (WHERE length(ticker) > 10) FROM s
UNION ALL SELECT 'dim_ticker', 'company_name_length', count(*) FILTER (WHERE length(company_name) > 100) FROM s
UNION ALL SELECT 'dim_ticker', 'sector_length', count(*) FILTER (WHERE length(sector) > 50) FROM s
UNION ALL SELECT 'dim_ticker', 'industry_length', count(*) FILTER (WHERE length(industry) > 80) FROM s
UNION ALL SELECT 'fact_forecasts', 'forecast_id_unique', count(forecast_id) - count(DISTINCT forecast_id) FROM f
UNION ALL SELECT 'fact_forecasts', 'not_null', count(*) FILTER (WHERE date_key IS NULL OR ticker_key IS NULL OR model_name IS NULL OR run_date IS NULL) FROM f
UNION ALL SELECT 'fact_forecasts', 'model_name_length', count(*) FILTER (WHERE length(model_name) > 50) FROM f
UNION ALL SELECT 'fact_forecasts', 'date_key_reference', count(*) FILTER (WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM dates)) FROM f
UNION ALL SELECT 'fact_forecasts', 'ticker_key_reference', count(*) FILTER (WHERE ticker_key IS NOT NULL AND ticker_key NOT IN (SELECT list_position FROM watchlist)) FROM f
"""

VW_FORECASTS_SQL = """
SELECT CAST(strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d') AS DATE) AS full_date, w.ticker, f.model_name,
  f.forecast_value, f.lower_bound, f.upper_bound, f.run_date
FROM stored_forecasts f JOIN watchlist w ON f.ticker_key = w.list_position
WHERE f.date_key BETWEEN 20180101 AND 20271231
  AND strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d') IS NOT NULL
"""

ATTACH_SURROGATE_KEYS_SQL = CLEAN_PANEL + """
SELECT CAST(strftime(p.date, '%Y%m%d') AS INTEGER) AS date_key, w.list_position::INT AS ticker_key,
  p.open, p.high, p.low, p.close, p.adj_close, p.volume, p.daily_return
FROM panel p JOIN watchlist w ON p.ticker = w.ticker
"""

PIVOT_PANEL_SQL = WATCHLIST_PANEL + """
SELECT date,
  max(adj_close) FILTER (WHERE ticker = 'KORV') AS KORV, max(adj_close) FILTER (WHERE ticker = 'BALM') AS BALM,
  max(adj_close) FILTER (WHERE ticker = 'TENX') AS TENX, max(adj_close) FILTER (WHERE ticker = 'PAYR') AS PAYR,
  max(adj_close) FILTER (WHERE ticker = 'DRAV') AS DRAV, max(adj_close) FILTER (WHERE ticker = 'OSPR') AS OSPR,
  max(adj_close) FILTER (WHERE ticker = 'MELK') AS MELK, max(adj_close) FILTER (WHERE ticker = 'FYNE') AS FYNE,
  max(adj_close) FILTER (WHERE ticker = 'CURA') AS CURA, max(adj_close) FILTER (WHERE ticker = 'VIDL') AS VIDL
FROM panel GROUP BY date
"""

PREVIEW_ROWS_SQL = CLEAN_PANEL + """
SELECT 'head' AS part, n::INT AS n, date, ticker, open, high, low, close, adj_close, volume, daily_return FROM (
  SELECT *, row_number() OVER (ORDER BY ticker, date) AS n FROM panel) WHERE n <= 5
UNION ALL
SELECT 'tail', (6 - k)::INT, date, ticker, open, high, low, close, adj_close, volume, daily_return FROM (
  SELECT *, row_number() OVER (ORDER BY ticker DESC, date DESC) AS k FROM panel) WHERE k <= 5
"""

SLICE_SERIES_SQL = CLEAN_PANEL + """
SELECT date, close, adj_close FROM panel
WHERE ticker = 'KORV' AND date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
"""

RETURN_HISTOGRAM_SQL = CLEAN_PANEL + """,
r AS (SELECT ticker, daily_return AS x FROM panel WHERE daily_return IS NOT NULL),
e AS (
  SELECT ticker, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
                 CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM r GROUP BY ticker
),
bins AS (SELECT ticker, lo, (hi - lo) / 100 AS w, b FROM e, range(1, 101) AS t(b)),
edges AS (SELECT ticker, b, lo + (b - 1) * w AS bin_lower, lo + b * w AS bin_upper FROM bins)
SELECT d.ticker, d.b::INT AS bin, d.bin_lower, d.bin_upper,
  (SELECT count(*) FROM r WHERE r.ticker = d.ticker AND r.x >= d.bin_lower AND (r.x < d.bin_upper OR d.b = 100)
     AND (d.b = 1 OR r.x >= d.bin_lower)) AS count
FROM edges d
"""

AUDIT_REPORT_SQL = WATCHLIST_PANEL + """,
raw AS (
  SELECT * FROM raw_quotes WHERE snapshot_date = (SELECT max(snapshot_date) FROM raw_quotes)
    AND ticker IN (SELECT ticker FROM watchlist)
),
rm AS (
  SELECT count(*) AS raw_rows,
    sum((open_price IS NULL OR isnan(open_price))::INT + (high_price IS NULL OR isnan(high_price))::INT
      + (low_price IS NULL OR isnan(low_price))::INT + (close_price IS NULL OR isnan(close_price))::INT
      + (adj_close IS NULL OR isnan(adj_close))::INT + (volume IS NULL OR isnan(volume))::INT) AS raw_missing,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT quote_date, ticker FROM raw)) AS raw_dupes
  FROM raw
),
cm AS (
  SELECT count(DISTINCT ticker) AS tickers,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT date, ticker FROM panel)) AS clean_dupes,
    sum((open IS NULL)::INT + (high IS NULL)::INT + (low IS NULL)::INT + (close IS NULL)::INT + (adj_close IS NULL)::INT) AS clean_nulls,
    count(*) FILTER (WHERE adj_close <= 0) AS nonpos,
    count(*) FILTER (WHERE volume = 0) AS zero_vol,
    round_even(max(abs(daily_return)) * 100, 2) AS mx,
    strftime(min(date), '%Y-%m-%d') AS s, strftime(max(date), '%Y-%m-%d') AS e
  FROM panel
)
SELECT 'Raw rows' AS "Check", raw_rows::VARCHAR AS "Result", 'PASS' AS "Status" FROM rm
UNION ALL SELECT 'Tickers', tickers::VARCHAR, CASE WHEN tickers = 10 THEN 'PASS' ELSE 'FAIL' END FROM cm
UNION ALL SELECT 'Raw missing fields', raw_missing::VARCHAR, 'PASS' FROM rm
UNION ALL SELECT 'Duplicate (Date,Ticker)', raw_dupes::VARCHAR, CASE WHEN raw_dupes > 0 THEN 'FAIL' ELSE 'PASS' END FROM rm
UNION ALL SELECT 'Processed duplicate (date,ticker)', clean_dupes::VARCHAR, CASE WHEN clean_dupes > 0 THEN 'FAIL' ELSE 'PASS' END FROM cm
UNION ALL SELECT 'Processed null price fields', clean_nulls::VARCHAR, CASE WHEN clean_nulls > 0 THEN 'FAIL' ELSE 'PASS' END FROM cm
UNION ALL SELECT 'Non-positive adjusted prices', nonpos::VARCHAR, CASE WHEN nonpos > 0 THEN 'FAIL' ELSE 'PASS' END FROM cm
UNION ALL SELECT 'Zero-volume processed rows', zero_vol::VARCHAR, 'PASS' FROM cm
UNION ALL SELECT 'Maximum absolute daily log return', printf('%.2f', mx), CASE WHEN mx IS NULL OR mx < 50 THEN 'PASS' ELSE 'FAIL' END FROM cm
UNION ALL SELECT 'Historical start', s, 'PASS' FROM cm
UNION ALL SELECT 'Historical end', e, 'PASS' FROM cm
"""


VALUE_AT_RISK_SQL = CLEAN_PANEL + """,
l AS (
  SELECT ticker, 100 * (1 - exp(daily_return)) AS loss,
    row_number() OVER (PARTITION BY ticker ORDER BY daily_return NULLS LAST) AS place
  FROM panel
),
n AS (SELECT ticker, count(loss) AS n_days FROM l GROUP BY ticker),
k AS (SELECT ticker, tail, n_days, (tail * n_days + 99) // 100 AS k FROM n, (VALUES (5), (1)) AS t(tail))
SELECT k.ticker, tail::INT AS tail_percent, n_days,
  max(loss) FILTER (WHERE place = k) AS value_at_risk_pct, avg(loss) FILTER (WHERE place <= k) AS expected_shortfall_pct
FROM k JOIN l ON l.ticker = k.ticker GROUP BY ALL
"""

PORTFOLIO_RISK_SQL = WATCHLIST_PANEL + """,
t AS (SELECT count(DISTINCT ticker) AS n FROM panel),
r AS (SELECT ticker, date, exp(daily_return) - 1 AS r FROM panel),
days AS (SELECT date, sum(r / n) AS p FROM r, t GROUP BY date, n HAVING count(r) = n)
SELECT r.ticker, 1.0::DOUBLE / n AS weight, count(p) AS n_days,
  stddev_samp(r) FILTER (WHERE p IS NOT NULL) * sqrt(252) AS volatility,
  (SELECT stddev_samp(p) * sqrt(252) FROM days) AS portfolio_volatility,
  covar_samp(r, p) / n / (SELECT var_samp(p) FROM days) AS risk_share
FROM r CROSS JOIN t LEFT JOIN days USING (date) GROUP BY r.ticker, n
"""

TRADING_CALENDAR_AUDIT_SQL = CLEAN_PANEL + """,
days AS (
  SELECT ticker, CAST(g AS DATE) AS date
  FROM (SELECT ticker, min(date) AS lo, max(date) AS hi FROM panel GROUP BY ticker),
    generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 1 DAY) AS t(g)
),
marked AS (
  SELECT d.ticker, d.date, p.adj_close, p.date IS NOT NULL AS present,
    isodow(d.date) > 5 OR d.date IN (SELECT holiday_date FROM market_holidays WHERE market = 'XEXA') AS closed
  FROM days d LEFT JOIN panel p ON p.ticker = d.ticker AND p.date = d.date
)
SELECT ticker, date, CASE WHEN present THEN 'closed day' ELSE 'missing session' END AS issue, adj_close
FROM marked WHERE present = closed
"""

FORECAST_SCORECARD_SQL = CLEAN_PANEL + """,
base AS (
  SELECT ticker, run_date, forecast_date, arg_max(forecast_value, archive_id)::DOUBLE AS b
  FROM forecast_archive WHERE model_name = 'NAIVE' AND forecast_value IS NOT NULL GROUP BY ALL
),
s AS (
  SELECT f.ticker, f.run_date, f.model_name, f.forecast_value::DOUBLE AS f, b, p.adj_close AS a
  FROM forecast_archive f JOIN base USING (ticker, run_date, forecast_date)
  JOIN panel p ON p.ticker = f.ticker AND p.date = f.forecast_date
  WHERE f.model_name <> 'NAIVE' AND f.forecast_value IS NOT NULL AND p.adj_close > 0
)
SELECT ticker, run_date, model_name, count(*) AS n_scored,
  sqrt(avg((a - f) ** 2)) AS model_rmse, sqrt(avg((a - b) ** 2)) AS naive_rmse,
  100 * avg(abs(a - f) / a) AS model_mape, 100 * avg(abs(a - b) / a) AS naive_mape,
  1 - sqrt(avg((a - f) ** 2)) / nullif(sqrt(avg((a - b) ** 2)), 0) AS skill_vs_naive
FROM s GROUP BY ALL
"""

FORECAST_INTERVAL_COVERAGE_SQL = CLEAN_PANEL + """,
j AS (
  SELECT f.model_name, f.ticker, lower_bound::DOUBLE AS lo, upper_bound::DOUBLE AS hi, p.adj_close AS a
  FROM forecast_archive f LEFT JOIN panel p ON p.ticker = f.ticker AND p.date = f.forecast_date
)
SELECT model_name, ticker, count(lo + hi + a) AS n_judged, count(*) FILTER (WHERE lo <= a AND a <= hi) AS n_inside,
  count(*) FILTER (WHERE lo <= a AND a <= hi) / nullif(count(lo + hi + a), 0) AS coverage
FROM j GROUP BY ALL
"""

BASELINE_BACKTEST_SQL = CLEAN_PANEL + _WEEKDAY_GRID + """,
cuts AS (
  SELECT ticker, ((n - 30 - rn) // 100) AS fold, rn AS cut, p AS last
  FROM num
  WHERE n - 30 - rn >= 0 AND (n - 30 - rn) % 100 = 0 AND (n - 30 - rn) // 100 < 5 AND rn >= 100
),
known AS (
  SELECT c.ticker, c.fold, c.cut, c.last, min(k.p) FILTER (WHERE k.rn = 1) AS first,
    list_reduce(list(k.p ORDER BY k.rn), lambda s, x: 0.2::DOUBLE * x + 0.8::DOUBLE * s) AS smooth
  FROM cuts c JOIN num k ON k.ticker = c.ticker AND k.rn <= c.cut GROUP BY ALL
),
steps AS (
  SELECT k.*, t.rn - k.cut AS step, t.p AS actual FROM known k JOIN num t ON t.ticker = k.ticker AND t.rn > k.cut AND t.rn <= k.cut + 30
),
g AS (
  SELECT *, 'drift' AS model, last + step * (last - first) / (cut - 1) AS guess FROM steps
  UNION ALL SELECT *, 'smoothing', smooth FROM steps
),
sides AS (
  SELECT *, CASE WHEN abs(guess - last) > last * 1e-9 THEN sign(guess - last) ELSE 0 END AS gs,
    CASE WHEN abs(actual - last) > last * 1e-9 THEN sign(actual - last) ELSE 0 END AS acs
  FROM g
)
SELECT ticker, fold::INT AS fold, model, sqrt(avg((actual - guess) ** 2)) AS rmse,
  CASE WHEN count(*) FILTER (WHERE actual = 0) = 0 THEN 100 * avg(abs((actual - guess) / actual)) END AS mape,
  1 - sqrt(avg((actual - guess) ** 2)) / nullif(sqrt(avg((actual - last) ** 2)), 0) AS skill_vs_naive,
  count(*) FILTER (WHERE gs <> 0 AND acs <> 0) AS direction_steps, count(*) FILTER (WHERE gs <> 0 AND gs = acs) AS direction_hits
FROM sides GROUP BY ALL
"""


DIVERSIFICATION_CANDIDATES_SQL = CLEAN_PANEL + """,
r AS (SELECT ticker, date, exp(daily_return) - 1 AS r FROM panel),
held AS (SELECT * FROM r WHERE ticker IN (SELECT ticker FROM watchlist)),
days AS (
  SELECT date, avg(r) AS p FROM held GROUP BY date
  HAVING count(r) = (SELECT count(DISTINCT ticker) FROM held)
),
m AS (
  SELECT ticker, count(p) AS n_days, var_samp(p) AS own, var_samp(r) AS other, covar_samp(p, r) AS shared
  FROM (
    SELECT r.ticker, CASE WHEN r.r IS NOT NULL THEN p END AS p, CASE WHEN p IS NOT NULL THEN r.r END AS r
    FROM r LEFT JOIN days USING (date) WHERE r.ticker NOT IN (SELECT ticker FROM watchlist)
  ) GROUP BY ticker
),
w AS (
  SELECT *, CASE WHEN n_days < 3 THEN NULL WHEN own + other - 2 * shared < 1e-20 THEN 0.0
    ELSE greatest(0, least(1, (own - shared) / (own + other - 2 * shared))) END AS w
  FROM m
)
SELECT ticker, n_days, CASE WHEN n_days >= 3 THEN sqrt(own * 252) END AS portfolio_volatility, w AS best_weight,
  sqrt(252 * ((1 - w) ** 2 * own + 2 * w * (1 - w) * shared + w ** 2 * other)) AS best_volatility
FROM w
"""

RISK_ATTRIBUTION_SQL = CLEAN_PANEL + """,
sectors AS (
  SELECT ticker, sector FROM securities QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY updated_at DESC, security_id DESC) = 1
),
r AS (SELECT p.ticker, date, daily_return AS y, sector FROM panel p LEFT JOIN sectors s ON p.ticker = s.ticker),
peers AS (
  SELECT a.ticker, a.date, avg(b.y) AS s FROM r a JOIN r b
  ON a.sector = b.sector AND a.date = b.date AND a.ticker <> b.ticker AND b.ticker <> 'XCMP' GROUP BY ALL
),
d AS (
  SELECT r.ticker, r.y, m.y AS m, s
  FROM r JOIN r m ON m.ticker = 'XCMP' AND m.date = r.date JOIN peers p ON p.ticker = r.ticker AND p.date = r.date
  WHERE r.y IS NOT NULL AND m.y IS NOT NULL AND s IS NOT NULL
),
c AS (SELECT ticker, count(*) AS n_days, var_pop(y) AS yy, corr(y, m) AS ym, corr(y, s) AS ys, corr(m, s) AS ms FROM d GROUP BY ticker),
parts AS (
  SELECT ticker, n_days, CASE WHEN n_days >= 4 AND yy > 1e-28 THEN ym ** 2 END AS market,
    (ym ** 2 + ys ** 2 - 2 * ym * ys * ms) / (1 - ms ** 2) AS fitted
  FROM c
)
SELECT t.ticker, coalesce(n_days, 0) AS n_days, market AS market_part,
  CASE WHEN market IS NOT NULL THEN fitted - market END AS sector_part, CASE WHEN market IS NOT NULL THEN 1 - fitted END AS own_part
FROM (SELECT DISTINCT ticker FROM panel WHERE ticker <> 'XCMP') t LEFT JOIN parts USING (ticker)
"""

LOAD_UNIVERSE_WAREHOUSE_SQL = CLEAN_PANEL + """,
keys AS (
  SELECT ticker, list_position AS ticker_key FROM watchlist
  UNION ALL
  SELECT ticker, (SELECT max(list_position) FROM watchlist) + row_number() OVER (ORDER BY ticker)
  FROM (SELECT DISTINCT ticker FROM securities WHERE length(ticker) <= 10 AND ticker NOT IN (SELECT ticker FROM watchlist))
),
suspect AS (
  SELECT DISTINCT ticker FROM panel
  WHERE NOT adj_close > 0 OR abs(daily_return) >= 0.5 OR NOT date BETWEEN DATE '2018-01-01' AND DATE '2027-12-31'
    OR abs(round(greatest(open, high, low, close, adj_close), 4)) >= 1e8 OR abs(round(least(open, high, low, close, adj_close), 4)) >= 1e8
),
loaded AS (SELECT * FROM panel JOIN keys USING (ticker) WHERE ticker NOT IN (SELECT ticker FROM suspect))
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, ticker_key::INT AS ticker_key,
  TRY_CAST(open AS DECIMAL(12,4)) AS open, TRY_CAST(high AS DECIMAL(12,4)) AS high, TRY_CAST(low AS DECIMAL(12,4)) AS low,
  TRY_CAST(close AS DECIMAL(12,4)) AS close, TRY_CAST(adj_close AS DECIMAL(12,4)) AS adj_close, volume,
  TRY_CAST(daily_return AS DECIMAL(10,6)) AS daily_return
FROM loaded
"""


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL."""
    return {
        "read_latest_snapshot": READ_LATEST_SNAPSHOT_SQL,
        "select_universe": SELECT_UNIVERSE_SQL,
        "clean_prices": CLEAN_PRICES_SQL,
        "clean_prices_strict": CLEAN_PRICES_STRICT_SQL,
        "count_duplicates": COUNT_DUPLICATES_SQL,
        "profile_columns": PROFILE_COLUMNS_SQL,
        "count_zero_volume": COUNT_ZERO_VOLUME_SQL,
        "ticker_coverage": TICKER_COVERAGE_SQL,
        "dataset_summary": DATASET_SUMMARY_SQL,
        "validate_prices": VALIDATE_PRICES_SQL,
        "drawdown": DRAWDOWN_SQL,
        "max_drawdown": MAX_DRAWDOWN_SQL,
        "rebased_index": REBASED_INDEX_SQL,
        "cumulative_return_rank": CUMULATIVE_RETURN_RANK_SQL,
        "return_lags": RETURN_LAGS_SQL,
        "moving_averages": MOVING_AVERAGES_SQL,
        "annualized_volatility": ANNUALIZED_VOLATILITY_SQL,
        "rsi": RSI_SQL,
        "bollinger_position": BOLLINGER_POSITION_SQL,
        "calendar_label": CALENDAR_LABEL_SQL,
        "excess_kurtosis": EXCESS_KURTOSIS_SQL,
        "risk_profile": RISK_PROFILE_SQL,
        "volatility_regime": VOLATILITY_REGIME_SQL,
        "benchmark_correlation": BENCHMARK_CORRELATION_SQL,
        "return_correlation": RETURN_CORRELATION_SQL,
        "value_and_downside": VALUE_AND_DOWNSIDE_SQL,
        "rank_by_metric": RANK_BY_METRIC_SQL,
        "describe_prices": DESCRIBE_PRICES_SQL,
        "resample_business_days": RESAMPLE_BUSINESS_DAYS_SQL,
        "future_business_days": FUTURE_BUSINESS_DAYS_SQL,
        "future_sessions": FUTURE_SESSIONS_SQL,
        "walk_forward_folds": WALK_FORWARD_FOLDS_SQL,
        "naive_forecast_errors": NAIVE_FORECAST_ERRORS_SQL,
        "check_constraints": CHECK_CONSTRAINTS_SQL,
        "vw_forecasts": VW_FORECASTS_SQL,
        "attach_surrogate_keys": ATTACH_SURROGATE_KEYS_SQL,
        "pivot_panel": PIVOT_PANEL_SQL,
        "preview_rows": PREVIEW_ROWS_SQL,
        "slice_series": SLICE_SERIES_SQL,
        "return_histogram": RETURN_HISTOGRAM_SQL,
        "audit_report": AUDIT_REPORT_SQL,
        "naive_forecast": NAIVE_FORECAST_SQL,
        "concentration_pairs": CONCENTRATION_PAIRS_SQL,
        "seasonal_decomposition": SEASONAL_DECOMPOSITION_SQL,
        "load_star_schema": LOAD_STAR_SCHEMA_SQL,
        "vw_prices": VW_PRICES_SQL,
        "vw_price_analytics": VW_PRICE_ANALYTICS_SQL,
        "flag_trading_days": FLAG_TRADING_DAYS_SQL,
        "clean_latest_snapshot": CLEAN_LATEST_SNAPSHOT_SQL,
        "export_table": CLEAN_PRICES_SQL,
        "scan_prices_csv": CLEAN_PRICES_SQL,
        "seed_dim_ticker": SEED_DIM_TICKER_SQL,
        "stream_raw_dedupe": STREAM_RAW_DEDUPE_SQL,
        "stream_latest_bar": STREAM_LATEST_BAR_SQL,
        "stream_ticker_coverage": STREAM_TICKER_COVERAGE_SQL,
        "stream_quality_counts": STREAM_QUALITY_COUNTS_SQL,
        "drawdown_episodes": DRAWDOWN_EPISODES_SQL,
        "snapshot_restatements": SNAPSHOT_RESTATEMENTS_SQL,
        "value_at_risk": VALUE_AT_RISK_SQL,
        "portfolio_risk": PORTFOLIO_RISK_SQL,
        "trading_calendar_audit": TRADING_CALENDAR_AUDIT_SQL,
        "forecast_scorecard": FORECAST_SCORECARD_SQL,
        "forecast_interval_coverage": FORECAST_INTERVAL_COVERAGE_SQL,
        "baseline_backtest": BASELINE_BACKTEST_SQL,
        "diversification_candidates": DIVERSIFICATION_CANDIDATES_SQL,
        "risk_attribution": RISK_ATTRIBUTION_SQL,
        "load_universe_warehouse": LOAD_UNIVERSE_WAREHOUSE_SQL,
    }
