"""Report jobs over the raw snapshot, price and legacy tables.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame. The
``*_SQL`` constants state the same results in DuckDB SQL over tables
registered under their names; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.functions.calendar import run_calendar_columns
from pregao.functions.numbers import parse_quantity, parse_weight
from pregao.operators import approx, audits, history, prices, tickers
from pregao.plans.refinement import DAILY_HOLDINGS_SUMMARY_SQL, refine_per_day
from pregao.plans.sql_text import calendar_sql, plain_number_sql, quantity_sql, weight_sql
from pregao.session import load_table


def _snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "snapshot_rows")


def _prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.coerce_prices(load_table(spark, tables_dir, "price_rows"))


def parse_weight_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct weight text of the snapshot rows with its parsed value."""
    return _snapshot(spark, tables_dir).select("part").distinct().select("part", parse_weight("part").alias("weight"))


def parse_quantity_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct theoretical-quantity text with its parsed value."""
    return (
        _snapshot(spark, tables_dir)
        .select("theoricalQty")
        .distinct()
        .select("theoricalQty", parse_quantity("theoricalQty").alias("quantity"))
    )


def run_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run calendar columns for each distinct ingest stamp taken as a run time."""
    stamps = _snapshot(spark, tables_dir).select(F.col("data_processamento").alias("as_of")).distinct()
    cols = run_calendar_columns(F.col("as_of"))
    return stamps.select("as_of", *[c.alias(n) for n, c in cols.items()])


def coerce_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price and volume text of the price rows as doubles."""
    return _prices(spark, tables_dir)


def snapshot_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.snapshot_totals(_snapshot(spark, tables_dir))


def segment_weight_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.segment_weight_totals(_snapshot(spark, tables_dir))


def daily_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.daily_completeness(_snapshot(spark, tables_dir))


def number_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.number_parse_audit(
        _snapshot(spark, tables_dir),
        load_table(spark, tables_dir, "price_rows"),
        load_table(spark, tables_dir, "legacy_snapshot_rows"),
    )


def dedupe_snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.dedupe_rows(_snapshot(spark, tables_dir))


def latest_run_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.latest_run_per_day(_snapshot(spark, tables_dir))


def late_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.late_rows_report(_snapshot(spark, tables_dir))


def ticker_variant_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.ticker_variant_audit(
        {
            "snapshot_rows": _snapshot(spark, tables_dir),
            "price_rows": load_table(spark, tables_dir, "price_rows"),
        }
    )


def company_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.company_name_variants(_snapshot(spark, tables_dir))


def ticker_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.ticker_history(_snapshot(spark, tables_dir))


def membership_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.membership_changes(_snapshot(spark, tables_dir))


def weight_day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.weight_day_over_day(_snapshot(spark, tables_dir))


def top_weighted_holdings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.top_weighted_holdings(_snapshot(spark, tables_dir), n=10)


def portfolio_daily_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.portfolio_daily_return(_snapshot(spark, tables_dir), _prices(spark, tables_dir))


def map_legacy_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the older feed with the ticker found by company name and share type."""
    return tickers.map_legacy_tickers(load_table(spark, tables_dir, "legacy_snapshot_rows"), _snapshot(spark, tables_dir))


def class_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.class_transitions(refine_per_day(spark, tables_dir))


def price_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.price_daily_summary(_prices(spark, tables_dir))


def price_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.price_quality_audit(_prices(spark, tables_dir))


def holding_market_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.holding_market_value(_snapshot(spark, tables_dir), _prices(spark, tables_dir))


def daily_price_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.daily_price_returns(_prices(spark, tables_dir))


def approx_distinct_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_tickers(_snapshot(spark, tables_dir))


def approx_weight_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_weight_quantiles(_snapshot(spark, tables_dir))


def approx_heavy_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.heavy_tickers(_snapshot(spark, tables_dir))


# DuckDB statements of the reports above.
_W = weight_sql("part")
_Q = quantity_sql("theoricalQty")
_PRICES = f"""(SELECT cod, {plain_number_sql('prcAbert')} AS prcAbert, {plain_number_sql('prcFchmt')} AS prcFchmt,
  {plain_number_sql('prcMax')} AS prcMax, {plain_number_sql('prcMin')} AS prcMin,
  {plain_number_sql('voltot')} AS voltot, data_processamento, data_particao FROM price_rows)"""
_OFF_DAY = "strftime(data_processamento, '%Y-%m-%d') <> data_particao"
_CLOSES = f"""(SELECT cod, data_particao, max_by(prcFchmt, (data_processamento, prcFchmt)) AS close
  FROM {_PRICES} WHERE cod IS NOT NULL AND prcFchmt IS NOT NULL GROUP BY cod, data_particao)"""
_EDGE = "'^[ ' || chr(9) || chr(160) || ']+|[ ' || chr(9) || chr(160) || ']+$'"

WEIGHT_VALUES_SQL = f"SELECT part, {_W} AS weight FROM (SELECT DISTINCT part FROM snapshot_rows)"
QUANTITY_VALUES_SQL = f"SELECT theoricalQty, {_Q} AS quantity FROM (SELECT DISTINCT theoricalQty FROM snapshot_rows)"
RUN_CALENDAR_SQL = f"""SELECT as_of, {calendar_sql('as_of')}
FROM (SELECT DISTINCT data_processamento AS as_of FROM snapshot_rows)"""
COERCED_PRICES_SQL = f"SELECT * FROM {_PRICES}"
SNAPSHOT_TOTALS_SQL = f"""SELECT data_particao, data_processamento, count(*) AS rows,
  count(DISTINCT cod) AS tickers, sum({_W}) AS weight_sum, max({weight_sql('partAcum')}) AS max_running_weight
FROM snapshot_rows GROUP BY data_particao, data_processamento"""
SEGMENT_WEIGHT_TOTALS_SQL = f"""SELECT data_particao, segment, count(*) AS rows, count(DISTINCT cod) AS tickers,
  sum({_W}) AS weight_total, sum({_Q}) AS quantity_total
FROM snapshot_rows GROUP BY data_particao, segment"""
DAILY_COMPLETENESS_SQL = f"""WITH d AS (
  SELECT *, count(*) AS c FROM snapshot_rows GROUP BY ALL)
SELECT data_particao, CAST(sum(c) AS BIGINT) AS rows, count(DISTINCT data_processamento) AS runs,
  CAST(sum(CASE WHEN cod IS NULL THEN c ELSE 0 END) AS BIGINT) AS null_cod,
  CAST(sum(CASE WHEN part IS NOT NULL AND {_W} IS NULL THEN c ELSE 0 END) AS BIGINT) AS bad_weight,
  CAST(sum(CASE WHEN theoricalQty IS NOT NULL AND {_Q} IS NULL THEN c ELSE 0 END) AS BIGINT) AS bad_quantity,
  CAST(sum(c) - count(*) AS BIGINT) AS duplicate_rows,
  CAST(sum(CASE WHEN {_OFF_DAY} THEN c ELSE 0 END) AS BIGINT) AS off_day_rows
FROM d GROUP BY data_particao"""


def _audit_sql(table: str, column: str, parsed: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE {column} IS NULL) AS nulls,
  count(*) FILTER (WHERE {column} IS NOT NULL AND {parsed} IS NOT NULL) AS parsed,
  count(*) FILTER (WHERE {column} IS NOT NULL AND {parsed} IS NULL) AS unparsable
FROM {table}"""


NUMBER_PARSE_AUDIT_SQL = "\nUNION ALL\n".join(
    [
        _audit_sql("snapshot_rows", "part", _W),
        _audit_sql("snapshot_rows", "partAcum", weight_sql("partAcum")),
        _audit_sql("snapshot_rows", "theoricalQty", _Q),
        *[_audit_sql("price_rows", c, plain_number_sql(c)) for c in ("prcAbert", "prcFchmt", "prcMax", "prcMin", "voltot")],
        _audit_sql("legacy_snapshot_rows", "peso", "(CASE WHEN NOT isnan(peso) THEN peso END)"),
        _audit_sql("legacy_snapshot_rows", "qtd", "qtd"),
    ]
)
DEDUPE_ROWS_SQL = "SELECT *, count(*) AS copies FROM snapshot_rows GROUP BY ALL"
LATEST_RUN_ROWS_SQL = """SELECT s.* FROM snapshot_rows s
JOIN (SELECT data_particao, max(data_processamento) AS m FROM snapshot_rows GROUP BY 1) l
  ON s.data_particao = l.data_particao AND s.data_processamento = l.m"""
LATE_ROWS_SQL = f"""SELECT data_particao, stamp_date, count(*) AS rows,
  CAST(date_diff('day', CAST(data_particao AS DATE), stamp_date) AS INTEGER) AS days_late,
  min(data_processamento) AS first_stamp, max(data_processamento) AS last_stamp
FROM (SELECT *, CAST(data_processamento AS DATE) AS stamp_date FROM snapshot_rows WHERE {_OFF_DAY})
GROUP BY data_particao, stamp_date"""
TICKER_VARIANTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, v.cod, v.canonical, v.rows, CAST(coalesce(e.rows, 0) AS BIGINT) AS canonical_rows
FROM (SELECT cod, upper(regexp_replace(cod, {_EDGE}, '', 'g')) AS canonical, count(*) AS rows
      FROM {t} WHERE cod IS NOT NULL GROUP BY cod) v
LEFT JOIN (SELECT cod, count(*) AS rows FROM {t} GROUP BY cod) e ON e.cod = v.canonical
WHERE v.canonical <> v.cod"""
    for t in ("snapshot_rows", "price_rows")
)
TICKER_HISTORY_SQL = """SELECT cod, CAST(min(data_particao) AS DATE) AS first_day, CAST(max(data_particao) AS DATE) AS last_day,
  count(DISTINCT data_particao) AS days_present, count(*) AS rows,
  count(DISTINCT asset) AS assets, count(DISTINCT type) AS types
FROM snapshot_rows WHERE cod IS NOT NULL GROUP BY cod"""
MEMBERSHIP_CHANGES_SQL = """WITH p AS (SELECT DISTINCT data_particao, cod FROM snapshot_rows WHERE cod IS NOT NULL),
s AS (SELECT * FROM (SELECT data_particao, lag(data_particao) OVER (ORDER BY data_particao) AS prev_day
      FROM (SELECT DISTINCT data_particao FROM snapshot_rows)) WHERE prev_day IS NOT NULL)
SELECT s.data_particao, p.cod, 'entered' AS change FROM s JOIN p ON p.data_particao = s.data_particao
WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.data_particao = s.prev_day AND q.cod = p.cod)
UNION ALL
SELECT s.data_particao, q.cod, 'left' AS change FROM s JOIN p q ON q.data_particao = s.prev_day
WHERE NOT EXISTS (SELECT 1 FROM p r WHERE r.data_particao = s.data_particao AND r.cod = q.cod)"""
WEIGHT_DAY_OVER_DAY_SQL = f"""WITH d AS (SELECT cod, data_particao, avg(w) AS weight
  FROM (SELECT cod, data_particao, {_W} AS w FROM snapshot_rows WHERE cod IS NOT NULL) GROUP BY 1, 2)
SELECT cod, data_particao, weight, lag(data_particao) OVER w AS prev_day, lag(weight) OVER w AS prev_weight,
  weight - lag(weight) OVER w AS change
FROM d WINDOW w AS (PARTITION BY cod ORDER BY data_particao)"""
TOP_WEIGHTED_SQL = f"""WITH t AS (SELECT data_particao, cod, round(sum(w), 9) AS weight_total
  FROM (SELECT data_particao, cod, {_W} AS w FROM snapshot_rows WHERE cod IS NOT NULL)
  GROUP BY 1, 2 HAVING sum(w) IS NOT NULL)
SELECT data_particao, CAST(rk AS INTEGER) AS rank, cod, weight_total FROM (
  SELECT *, row_number() OVER (PARTITION BY data_particao ORDER BY weight_total DESC, cod ASC) AS rk FROM t)
WHERE rk <= 10"""
CLASS_TRANSITIONS_SQL = f"""WITH r AS ({DAILY_HOLDINGS_SUMMARY_SQL}),
s AS (SELECT data_particao, cod, nome_empresa, tipo_acao, lag(data_particao) OVER w AS prev_day,
  lag(classificacao_peso) OVER w AS prev_class, classificacao_peso
  FROM r WINDOW w AS (PARTITION BY cod, nome_empresa, tipo_acao ORDER BY data_particao))
SELECT * FROM s WHERE prev_day IS NOT NULL AND prev_class IS DISTINCT FROM classificacao_peso"""
PRICE_DAILY_SUMMARY_SQL = f"""SELECT cod, data_particao, count(*) AS rows, min(prcMin) AS low, max(prcMax) AS high,
  avg(prcFchmt) AS avg_close, sum(voltot) AS volume FROM {_PRICES} GROUP BY cod, data_particao"""
PRICE_QUALITY_SQL = f"""SELECT data_particao, count(*) AS rows,
  count(*) FILTER (WHERE prcAbert IS NULL OR prcFchmt IS NULL OR prcMax IS NULL OR prcMin IS NULL) AS missing_price,
  count(*) FILTER (WHERE prcMax < prcMin) AS high_below_low,
  count(*) FILTER (WHERE prcFchmt > prcMax OR prcFchmt < prcMin) AS close_outside,
  count(*) FILTER (WHERE prcAbert > prcMax OR prcAbert < prcMin) AS open_outside
FROM {_PRICES} GROUP BY data_particao"""
MARKET_VALUE_SQL = f"""SELECT c.cod, c.data_particao, c.close, q.quantity, c.close * q.quantity AS market_value
FROM {_CLOSES} c JOIN (SELECT cod, data_particao, max({_Q}) AS quantity FROM snapshot_rows
  WHERE cod IS NOT NULL AND theoricalQty IS NOT NULL GROUP BY 1, 2 HAVING max({_Q}) IS NOT NULL) q
  ON c.cod = q.cod AND c.data_particao = q.data_particao"""
DAILY_RETURNS_SQL = f"""SELECT cod, data_particao, close, lag(data_particao) OVER w AS prev_day,
  CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS daily_return
FROM {_CLOSES} WINDOW w AS (PARTITION BY cod ORDER BY data_particao)"""
PORTFOLIO_RETURN_SQL = f"""SELECT r.data_particao, count(*) AS holdings, sum(w.weight) AS weight_total,
  CASE WHEN sum(w.weight) <> 0 THEN sum(w.weight * r.daily_return) / sum(w.weight) END AS portfolio_return
FROM ({DAILY_RETURNS_SQL}) r
ASOF JOIN (SELECT cod, data_particao, weight FROM ({WEIGHT_DAY_OVER_DAY_SQL}) WHERE weight IS NOT NULL) w
  ON r.cod = w.cod AND r.data_particao > w.data_particao
WHERE r.daily_return IS NOT NULL GROUP BY r.data_particao"""
LEGACY_TICKERS_SQL = r"""WITH s AS (
  SELECT trim(regexp_replace(nfc_normalize(upper(nfc_normalize(asset))), '\s+', ' ', 'g')) AS company,
    regexp_extract(type, '^\s*(\S+)', 1) AS kind, upper(regexp_replace(cod, '^[ \t\x{A0}]+|[ \t\x{A0}]+$', '', 'g')) AS cod
  FROM snapshot_rows),
t AS (SELECT company, kind, cod, count(*) AS n FROM s WHERE company <> '' AND kind <> '' AND cod <> '' GROUP BY ALL),
b AS (SELECT company, kind, cod, count(*) OVER (PARTITION BY company, kind) AS candidates,
  row_number() OVER (PARTITION BY company, kind ORDER BY n DESC, cod) AS place FROM t)
SELECT b.cod, l.*, coalesce(b.candidates, 0) AS candidates FROM legacy_snapshot_rows l
LEFT JOIN b ON b.place = 1 AND b.kind = regexp_extract(l.tipo, '^\s*(\S+)', 1)
  AND b.company = trim(regexp_replace(nfc_normalize(upper(nfc_normalize(l.acao))), '\s+', ' ', 'g'))"""
HEAVY_TICKERS_SQL = """SELECT cod, n / total AS share
FROM (SELECT cod, count(*) AS n FROM snapshot_rows GROUP BY cod),
     (SELECT CAST(count(*) AS DOUBLE) AS total FROM snapshot_rows)
WHERE n >= 0.0175 * total"""
COMPANY_NAME_VARIANTS_SQL = r"""SELECT canonical, count(*) AS variants, CAST(sum(n) AS BIGINT) AS rows
FROM (SELECT asset, count(*) AS n,
        trim(regexp_replace(nfc_normalize(upper(nfc_normalize(asset))), '\s+', ' ', 'g')) AS canonical
      FROM snapshot_rows WHERE asset IS NOT NULL GROUP BY asset)
GROUP BY canonical HAVING count(*) > 1"""
