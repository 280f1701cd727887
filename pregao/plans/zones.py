"""Jobs that write the raw and refined zones and read them back.

Each job works in a new folder below the cluster's shared checkpoint root
(``spark.checkpoint.dir``) and returns what a reader of the zone or the
catalog table sees afterwards.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pregao.operators import payloads as pl
from pregao.operators.prices import PRICE_COLS, coerce_prices
from pregao.plans import ingest as ingest_jobs
from pregao.plans import publish, reports
from pregao.plans.refinement import EXAMPLE_AS_OF
from pregao.sources.raw import append_raw, read_raw, write_raw
from pregao.sources import file_index
from pregao.sources import refined as refined_zone
from pregao.sources.refined import read_refined, register_refined, write_refined
from pregao.operators.summary import summarize_holdings
from pregao.session import load_table, scratch_path
from pregao.plans import sql_text as _sql

SECOND_AS_OF = "2025-03-17 12:00:00"
STAMP_AS_OF = "2025-03-16 23:59:59.900000"
# Record keys of a price response.
QUOTE_KEYS = ("cod", "asset", "type", "part", "theoricalQty", *PRICE_COLS)


def _table_name(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:10]}"


def stamp_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows re-stamped with one run time, read once for the batch."""
    return ingest_jobs.stamp_ingest(load_table(spark, tables_dir, "snapshot_rows"), STAMP_AS_OF)


def ingest_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored responses ingested into a new raw zone, read back."""
    root = scratch_path(spark, "ingest-payloads")
    payloads = load_table(spark, tables_dir, "portfolio_payloads")
    keys = pl.record_key_order(payloads, key_order=pl.RECORD_KEYS)
    ingest_jobs.ingest_payloads(payloads, f"{root}/raw", f"{root}/quarantine", keys=keys)
    return read_raw(spark, f"{root}/raw").select(*keys, "data_processamento", "data_particao")


def ingest_quote_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored price responses ingested into a new raw zone, with prices and volume as numbers, read back."""
    root, keys = scratch_path(spark, "ingest-quotes"), list(QUOTE_KEYS)
    ingest_jobs.ingest_payloads(load_table(spark, tables_dir, "quote_payloads"), f"{root}/raw", f"{root}/quarantine", keys=keys)
    return read_raw(spark, f"{root}/raw").select(*keys, "data_processamento", "data_particao")


def ingest_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price rows coerced and written into a new raw zone, read back."""
    root = scratch_path(spark, "ingest-prices")
    ingest_jobs.ingest_prices(load_table(spark, tables_dir, "price_rows"), f"{root}/raw")
    return read_raw(spark, f"{root}/raw")


def write_refined_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The refined summary appended twice to a new refined root, read back."""
    root = scratch_path(spark, "refined")
    refined = summarize_holdings(load_table(spark, tables_dir, "snapshot_rows"), as_of=EXAMPLE_AS_OF)
    write_refined(refined, root)
    write_refined(refined, root)
    return read_refined(spark, root)


def register_refined_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog table over a refined root holding two appends, registered twice."""
    root = scratch_path(spark, "refined")
    refined = summarize_holdings(load_table(spark, tables_dir, "snapshot_rows"), as_of=EXAMPLE_AS_OF)
    write_refined(refined, root)
    write_refined(refined, root)
    table = _table_name("refined_holdings")
    register_refined(spark, table, root)
    return register_refined(spark, table, root)


def _published_twice(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, str]:
    root = scratch_path(spark, "publish")
    write_raw(load_table(spark, tables_dir, "snapshot_rows"), f"{root}/raw")
    table = _table_name("refined_holdings")
    publish.refine_publish(spark, f"{root}/raw", f"{root}/refined", table, as_of=EXAMPLE_AS_OF)
    return publish.refine_publish(spark, f"{root}/raw", f"{root}/refined", table, as_of=SECOND_AS_OF), table


def refine_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog table after two publishing runs over the snapshot rows."""
    return _published_twice(spark, tables_dir)[0]


def publish_legacy_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The older feed refined and published as a catalog table with that feed's own group keys."""
    root = scratch_path(spark, "publish-legacy")
    write_raw(load_table(spark, tables_dir, "legacy_snapshot_rows"), f"{root}/raw")
    return publish.refine_publish(spark, f"{root}/raw", f"{root}/refined", _table_name("refined_legacy"), as_of=EXAMPLE_AS_OF)


def crawl_raw_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot and price rows filed in one raw zone, published as a table with the columns of both feeds."""
    root = scratch_path(spark, "crawl")
    rows = load_table(spark, tables_dir, "snapshot_rows")
    append_raw(rows, f"{root}/raw")
    append_raw(coerce_prices(load_table(spark, tables_dir, "price_rows")), f"{root}/raw")
    table = publish.publish_raw(spark, f"{root}/raw", _table_name("raw_rows"))
    return table.select(*rows.columns[:-2], *PRICE_COLS, "data_processamento", "data_particao")


def query_refined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class counts of the second run, queried from the published table and stored."""
    _, table = _published_twice(spark, tables_dir)
    sql = (
        "SELECT partition_date, classificacao_peso, categoria_quantidade, count(*) AS holdings, "
        f"sum(quantidade_registros) AS source_rows FROM {table} "
        "WHERE partition_date = DATE '2025-03-17' GROUP BY 1, 2, 3"
    )
    return refined_zone.query_refined(spark, sql, output=scratch_path(spark, "query-output"))


def refined_latest_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each holding's row from the latest run of the published table."""
    return publish.latest_refined(_published_twice(spark, tables_dir)[0])


def refined_partition_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticker partitions, holdings and source rows per run date of the published table."""
    return publish.partition_inventory(_published_twice(spark, tables_dir)[0])


def quarantine_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored responses without records, read back from the quarantine that a run leaves."""
    path, payloads = scratch_path(spark, "quarantine"), load_table(spark, tables_dir, "portfolio_payloads")
    ingest_jobs.quarantine_rejected(payloads, path)
    return spark.read.parquet(path).drop("fetch_day")


def trace_one_day_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows of tickers that occur on one filing day only, from the files that an index names."""
    root = scratch_path(spark, "trace")
    write_raw(load_table(spark, tables_dir, "snapshot_rows"), f"{root}/raw")
    wanted = file_index.one_day_values(spark, f"{root}/raw", f"{root}/index", "cod")
    return file_index.rows_with(spark, f"{root}/raw", f"{root}/index", "cod", wanted).rows


def payload_to_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored responses ingested, refined and published; the catalog table afterwards."""
    root = scratch_path(spark, "payload-catalog")
    payloads = load_table(spark, tables_dir, "portfolio_payloads")
    ingest_jobs.ingest_payloads(payloads, f"{root}/raw", f"{root}/quarantine")
    table = _table_name("refined_holdings")
    return publish.refine_publish(spark, f"{root}/raw", f"{root}/refined", table, as_of=EXAMPLE_AS_OF)


def backfill_refine_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The refined root after backfilling every filing day as its own dated run."""
    root = scratch_path(spark, "backfill")
    write_raw(load_table(spark, tables_dir, "snapshot_rows"), f"{root}/raw")
    publish.backfill_days(
        spark,
        f"{root}/raw",
        f"{root}/refined",
        f"{root}/progress",
        table=_table_name("refined_backfill"),
    )
    return read_refined(spark, f"{root}/refined")


# DuckDB statements of what readers of the zones see afterwards.
def _summary_sql(as_of: str) -> str:
    from pregao.plans.refinement import _HOLDING_KEYS
    from pregao.plans.sql_text import holdings_summary_sql, quantity_sql, weight_sql

    return holdings_summary_sql(
        "snapshot_rows", _HOLDING_KEYS, weight_sql("part"), quantity_sql("theoricalQty"), "segment", as_of, "cod"
    )


STAMPED_ROWS_SQL = f"""SELECT * REPLACE (TIMESTAMP '{STAMP_AS_OF}' AS data_processamento,
  '2025-03-16' AS data_particao) FROM snapshot_rows"""
REFINED_TWICE_SQL = f"SELECT * FROM ({_summary_sql(EXAMPLE_AS_OF)}) UNION ALL SELECT * FROM ({_summary_sql(EXAMPLE_AS_OF)})"
PUBLISHED_TWICE_SQL = f"SELECT * FROM ({_summary_sql(EXAMPLE_AS_OF)}) UNION ALL SELECT * FROM ({_summary_sql(SECOND_AS_OF)})"
SECOND_RUN_CLASSES_SQL = f"""SELECT partition_date, classificacao_peso, categoria_quantidade, count(*) AS holdings,
  CAST(sum(quantidade_registros) AS BIGINT) AS source_rows FROM ({_summary_sql(SECOND_AS_OF)}) GROUP BY 1, 2, 3"""
LATEST_REFINED_SQL = _summary_sql(SECOND_AS_OF)
PUBLISHED_INVENTORY_SQL = f"""SELECT partition_date,
  CAST(count(DISTINCT partition_acao) + max(CASE WHEN partition_acao IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS tickers,
  count(*) AS holdings, CAST(sum(quantidade_registros) AS BIGINT) AS source_rows
FROM ({PUBLISHED_TWICE_SQL}) GROUP BY partition_date"""

RAW_OF_BOTH_FEEDS_SQL = f"""SELECT segment, cod, asset, type, part, partAcum, theoricalQty, {", ".join(PRICE_COLS)},
  data_processamento, data_particao
FROM (SELECT * FROM snapshot_rows UNION ALL BY NAME SELECT * FROM ({reports.COERCED_PRICES_SQL}))"""

BACKFILLED_DAYS_SQL = """
WITH g AS (
  SELECT data_particao, cod, asset AS nome_empresa, type AS tipo_acao,
    sum(w) AS peso_total_carteira, avg(w) AS peso_medio_carteira, count(*) AS quantidade_registros,
    max(w) AS participacao_maxima, min(w) AS participacao_minima, sum(q) AS quantidade_teorica_total,
    avg(q) AS quantidade_teorica_media, min(segment) AS segmento
  FROM (SELECT *, {w} AS w, {q} AS q FROM snapshot_rows) GROUP BY data_particao, cod, asset, type
)
SELECT cod, nome_empresa, tipo_acao, peso_total_carteira, peso_medio_carteira, quantidade_registros,
  participacao_maxima, participacao_minima, quantidade_teorica_total, quantidade_teorica_media, segmento,
  {cal},
  {wc} AS classificacao_peso, {qc} AS categoria_quantidade,
  CAST(data_particao AS DATE) AS partition_date, cod AS partition_acao
FROM g""".format(
    w=_sql.weight_sql("part"),
    q=_sql.quantity_sql("theoricalQty"),
    cal=_sql.calendar_sql("(CAST(data_particao AS DATE) + INTERVAL 21 HOUR)"),
    wc=_sql.weight_class_sql("peso_total_carteira"),
    qc=_sql.quantity_class_sql("quantidade_teorica_total"),
)

ONE_DAY_TICKERS_SQL = """SELECT * FROM snapshot_rows
WHERE cod IN (SELECT cod FROM snapshot_rows GROUP BY cod HAVING count(DISTINCT data_particao) = 1)"""
