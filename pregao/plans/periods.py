"""Refined holdings for months, quarters, years and the whole history, from stored daily totals.

Each filing day is summed once, per holding and segment. Totals can be added up
again, so any period is answered from them without reading raw rows, and new
rows cost only their own days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pregao.functions.classes import classify_quantity, classify_weight
from pregao.operators.summary import MEASURES, SEGMENT, holding_totals, merge_totals
from pregao.plans.sql_text import quantity_class_sql, quantity_sql, weight_class_sql, weight_sql
from pregao.session import load_table, scratch_path
from pregao.sources.raw import DAY_COLUMN, read_raw, write_raw

KEYS = ("cod", "asset", "type")


def store_daily_totals(spark: SparkSession, raw_path: str, totals_path: str, days: list[str] | None = None) -> None:
    """Sum the raw rows of ``days`` (default: all) and replace what is stored for those days.

    A restart replaces the same days again, so nothing is counted twice.
    """
    raw = read_raw(spark, raw_path)
    if days is not None:
        raw = raw.where(F.col(DAY_COLUMN).isin(days))
    write_raw(holding_totals(raw, (DAY_COLUMN,)), totals_path)


def read_daily_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    spark.catalog.refreshByPath(totals_path)
    stored = spark.read.parquet(totals_path).schema
    fields = [StructField(f.name, StringType()) if f.name == DAY_COLUMN else f for f in stored.fields]
    return spark.read.schema(StructType(fields)).parquet(totals_path)


def refined_periods(totals: DataFrame) -> DataFrame:
    """Each holding in every month, quarter and year with rows, and in the whole history.

    ``period_start`` is the first calendar day of the period; for ``all`` it is
    the earliest filing day. Longer periods are merged from shorter ones, so
    the daily totals are read once.
    """
    day, by = F.to_date(DAY_COLUMN), ("period", "period_start", *KEYS)
    first = totals.agg(F.min(day).alias("first"))
    starts = [F.struct(F.lit(unit).alias("period"), F.trunc(day, unit).alias("period_start")) for unit in ("month", "quarter", "year")]
    whole = F.struct(F.lit("all").alias("period"), F.col("first").alias("period_start"))
    dated = totals.crossJoin(F.broadcast(first)).withColumn("p", F.explode(F.array(*starts, whole)))
    merged = merge_totals(dated.withColumns({"period": F.col("p.period"), "period_start": F.col("p.period_start")}), by)
    return merged.select(
        "period", "period_start", "cod", F.col("asset").alias("nome_empresa"), F.col("type").alias("tipo_acao"),
        *MEASURES, F.col(SEGMENT).alias("segmento"), classify_weight("peso_total_carteira").alias("classificacao_peso"),
        classify_quantity("quantidade_teorica_total").alias("categoria_quantidade"),
    )


def refine_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdings of all periods of the snapshot rows, from daily totals stored on the way."""
    root = scratch_path(spark, "periods")
    write_raw(load_table(spark, tables_dir, "snapshot_rows"), f"{root}/raw")
    store_daily_totals(spark, f"{root}/raw", f"{root}/totals")
    return refined_periods(read_daily_totals(spark, f"{root}/totals"))


# The same figures from the raw rows (DuckDB).
PERIODS_SQL = f"""
WITH rows AS (
  SELECT *, {weight_sql("part")} AS w, {quantity_sql("theoricalQty")} AS q, CAST(data_particao AS DATE) AS day FROM snapshot_rows
), dated AS (
  SELECT 'month' AS period, date_trunc('month', day)::DATE AS period_start, * FROM rows
  UNION ALL SELECT 'quarter', date_trunc('quarter', day)::DATE, * FROM rows
  UNION ALL SELECT 'year', date_trunc('year', day)::DATE, * FROM rows
  UNION ALL SELECT 'all', (SELECT min(day) FROM rows), * FROM rows
), summed AS (
  SELECT period, period_start, cod, asset AS nome_empresa, type AS tipo_acao, sum(w) AS peso_total_carteira,
    avg(w) AS peso_medio_carteira, count(*) AS quantidade_registros, max(w) AS participacao_maxima,
    min(w) AS participacao_minima, sum(q) AS quantidade_teorica_total, avg(q) AS quantidade_teorica_media, min(segment) AS segmento
  FROM dated GROUP BY ALL
)
SELECT *, {weight_class_sql('peso_total_carteira')} AS classificacao_peso, {quantity_class_sql('quantidade_teorica_total')} AS categoria_quantidade FROM summed"""
