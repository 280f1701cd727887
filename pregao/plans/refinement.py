"""Refinement jobs over the snapshot tables.

Each job takes ``(spark, tables_dir)`` where ``tables_dir`` holds one Parquet
file per table, and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.operators.roles import Roles, detect_roles
from pregao.operators.summary import placeholder_summary, summarize_holdings
from pregao.plans.sql_text import holdings_summary_sql, quantity_sql, weight_sql
from pregao.session import load_table

# The run time the published examples are stated for (session time zone UTC).
EXAMPLE_AS_OF = "2025-03-16 12:00:00"

ROLE_TABLES = (
    "snapshot_rows",
    "price_rows",
    "legacy_snapshot_rows",
    "portfolio_payloads",
    "landing_events",
)


def refine_holdings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise every snapshot row per (cod, asset, type) with detected roles."""
    return summarize_holdings(load_table(spark, tables_dir, "snapshot_rows"), as_of=EXAMPLE_AS_OF)


def refine_by_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refinement with caller-given roles: weight ``part``, quantity ``theoricalQty``, key ``cod``."""
    roles = Roles(weight="part", quantity="theoricalQty", keys=("cod",))
    return summarize_holdings(load_table(spark, tables_dir, "snapshot_rows"), as_of=EXAMPLE_AS_OF, roles=roles)


def refine_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refinement with the filing day as first key: one summary per day and holding."""
    rows = load_table(spark, tables_dir, "snapshot_rows")
    detected = detect_roles(rows.schema)
    roles = Roles(detected.weight, detected.quantity, ("data_particao", "cod", "asset", "type"))
    return summarize_holdings(rows, as_of=EXAMPLE_AS_OF, roles=roles)


def refine_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refine price-shaped rows: opening price as weight, volume as quantity."""
    return summarize_holdings(load_table(spark, tables_dir, "price_rows"), as_of=EXAMPLE_AS_OF)


def refine_legacy_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refine the older Portuguese-named feed with typed weights and quantities."""
    return summarize_holdings(load_table(spark, tables_dir, "legacy_snapshot_rows"), as_of=EXAMPLE_AS_OF)


def refine_placeholder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The opt-in placeholder output: constant measures, one row per snapshot row."""
    return placeholder_summary(load_table(spark, tables_dir, "snapshot_rows"), as_of=EXAMPLE_AS_OF)


def detect_table_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detected weight, quantity and key columns of each feed table, from its schema."""
    rows = []
    for name in ROLE_TABLES:
        roles = detect_roles(load_table(spark, tables_dir, name).schema)
        rows.append((name, roles.weight, roles.quantity, list(roles.keys)))
    return spark.createDataFrame(
        rows, "table_name string, weight_column string, quantity_column string, group_keys array<string>"
    )


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refined holdings and their source rows per weight class and quantity category."""
    refined = refine_holdings(spark, tables_dir)
    return refined.groupBy("classificacao_peso", "categoria_quantidade").agg(
        F.count(F.lit(1)).alias("holdings"),
        F.sum("quantidade_registros").alias("source_rows"),
    )


# DuckDB statements of each refinement's result over the same tables.
_HOLDING_KEYS = [("cod", "cod"), ("asset", "nome_empresa"), ("type", "tipo_acao")]
_DEFAULT_NAMES = ", 'EMPRESA_PADRAO' AS nome_empresa, 'TIPO_PADRAO' AS tipo_acao"

HOLDINGS_SUMMARY_SQL = holdings_summary_sql(
    "snapshot_rows", _HOLDING_KEYS, weight_sql("part"), quantity_sql("theoricalQty"),
    "segment", EXAMPLE_AS_OF, "cod",
)
TICKER_SUMMARY_SQL = holdings_summary_sql(
    "snapshot_rows", [("cod", "cod")], weight_sql("part"), quantity_sql("theoricalQty"),
    "segment", EXAMPLE_AS_OF, "cod", extra_cols=_DEFAULT_NAMES,
)
DAILY_HOLDINGS_SUMMARY_SQL = holdings_summary_sql(
    "snapshot_rows", [("data_particao", "data_particao")] + _HOLDING_KEYS, weight_sql("part"),
    quantity_sql("theoricalQty"), "segment", EXAMPLE_AS_OF, "cod",
)
PRICE_SUMMARY_SQL = holdings_summary_sql(
    "price_rows", [("cod", "cod")], weight_sql("prcAbert"), quantity_sql("voltot"),
    "'N/A'", EXAMPLE_AS_OF, "cod", extra_cols=_DEFAULT_NAMES,
)
LEGACY_SUMMARY_SQL = holdings_summary_sql(
    "legacy_snapshot_rows",
    [("acao", "nome_empresa"), ("tipo", "tipo_acao_original"), ("segmento", "segmento")],
    "(CASE WHEN peso IS NULL THEN 1.0 WHEN isnan(peso) THEN NULL ELSE peso END)",
    "(CASE WHEN qtd IS NULL THEN 1000.0 ELSE CAST(qtd AS DOUBLE) END)",
    None, EXAMPLE_AS_OF, "nome_empresa",
)
CLASS_DISTRIBUTION_SQL = f"""
SELECT classificacao_peso, categoria_quantidade, count(*) AS holdings,
       CAST(sum(quantidade_registros) AS BIGINT) AS source_rows
FROM ({HOLDINGS_SUMMARY_SQL}) GROUP BY 1, 2"""


def refine_latest_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refine only each filing day's latest ingest run, as day reruns leave the raw zone."""
    from pregao.operators.audits import latest_run_per_day

    rows = latest_run_per_day(load_table(spark, tables_dir, "snapshot_rows"))
    return summarize_holdings(rows, as_of=EXAMPLE_AS_OF)


LATEST_RUNS_SUMMARY_SQL = holdings_summary_sql(
    """(SELECT s.* FROM snapshot_rows s
  JOIN (SELECT data_particao, max(data_processamento) AS m FROM snapshot_rows GROUP BY 1) l
  ON s.data_particao = l.data_particao AND s.data_processamento = l.m)""",
    _HOLDING_KEYS, weight_sql("part"), quantity_sql("theoricalQty"), "segment", EXAMPLE_AS_OF, "cod",
)
