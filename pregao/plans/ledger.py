"""Filing days that are restated as late batches arrive, with every earlier figure kept.

All rows that arrive on one date are a batch. The ledger stores each batch's
totals per day and holding, and which batches make up each day. Figures as of
any date are running totals over the batches, so they can be reproduced later.

Below the ledger's folder: ``totals`` by day and arrival, ``known`` (the
restated holdings) by day, and ``batches``, which is written last. A batch that
isn't recorded there doesn't count, so after a failure the same call is simply
repeated: it replaces what the failed one left.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pregao.operators.summary import MEASURES, SEGMENT, holding_totals
from pregao.session import read_recorded
from pregao.sources.raw import DAY_COLUMN

ARRIVED = "arrived"
KEYS = ("cod", "asset", "type")
BATCHES = f"{DAY_COLUMN} string, row_count long, {ARRIVED} date"
TOTALS = (
    f"cod string, asset string, type string, {SEGMENT} string, __w_sum double, __w_n long, __w_max double, __w_min double, "
    f"__q_sum double, __q_n long, __n long, {DAY_COLUMN} string, {ARRIVED} date"
)
KNOWN = (
    "cod string, nome_empresa string, tipo_acao string, known_from date, known_until date, "
    + ", ".join(f"{m} {'long' if m == 'quantidade_registros' else 'double'}" for m in MEASURES)
    + f", segmento string, {DAY_COLUMN} string"
)


def arrival_date() -> Column:
    """When a snapshot row arrived: its filing day, or the date of its ingest stamp if that is later."""
    return F.greatest(F.to_date(DAY_COLUMN), F.to_date("data_processamento"))


def _replace(df: DataFrame, path: str, *keys: str) -> None:
    """Write ``df`` by ``keys``, replacing only the folders it has rows for."""
    df.hint("rebalance", *keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)


def known_holdings(totals: DataFrame) -> DataFrame:
    """Every holding as it was known from each arrival of its rows until the next.

    A holding has one row for each batch that touched it, so the windows stay small.
    """
    batch = totals.groupBy(DAY_COLUMN, *KEYS, ARRIVED).agg(
        *(F.sum(c).alias(c) for c in ("__w_sum", "__w_n", "__q_sum", "__q_n", "__n")),
        F.max("__w_max").alias("__w_max"), F.min("__w_min").alias("__w_min"), F.min(SEGMENT).alias(SEGMENT),
    )
    arrivals = Window.partitionBy(DAY_COLUMN, *KEYS).orderBy(ARRIVED)
    so_far = arrivals.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda name: F.sum(name).over(so_far)
    mean = lambda name, n: total(name) / F.nullif(total(n), F.lit(0))
    measures = (
        total("__w_sum"), mean("__w_sum", "__w_n"), total("__n"), F.max("__w_max").over(so_far), F.min("__w_min").over(so_far),
        total("__q_sum"), mean("__q_sum", "__q_n"),
    )
    return batch.select(
        DAY_COLUMN, "cod", F.col("asset").alias("nome_empresa"), F.col("type").alias("tipo_acao"),
        F.col(ARRIVED).alias("known_from"), F.lead(ARRIVED).over(arrivals).alias("known_until"),
        *(m.alias(name) for name, m in zip(MEASURES, measures)), F.min(SEGMENT).over(so_far).alias("segmento"),
    )


def file_batches(spark: SparkSession, rows: DataFrame, ledger_path: str, arrived: Column | None = None) -> list[dt.date]:
    """Add one or several batches of snapshot rows and restate the filing days that they touch.

    ``arrived`` dates each row and thereby names its batch. A batch that is
    recorded already was delivered again and adds nothing; identical rows
    within a batch all count. Returns the arrival dates of the new batches.
    """
    recorded = read_recorded(spark, f"{ledger_path}/batches", BATCHES)
    dated = rows.withColumn(ARRIVED, arrival_date() if arrived is None else arrived)
    new = dated.join(recorded.select(ARRIVED).distinct(), ARRIVED, "left_anti")
    _replace(holding_totals(new, (DAY_COLUMN, ARRIVED)), f"{ledger_path}/totals", DAY_COLUMN, ARRIVED)

    made_of = new.groupBy(DAY_COLUMN, ARRIVED).agg(F.count(F.lit(1)).alias("row_count"))
    entries = made_of.collect()  # one row for each day and batch
    if not entries:
        return []
    days, arrivals = sorted({r[DAY_COLUMN] for r in entries}), sorted({r[ARRIVED] for r in entries})
    counted = recorded.select(ARRIVED).distinct().union(spark.createDataFrame([(a,) for a in arrivals], f"{ARRIVED} date"))
    totals = read_recorded(spark, f"{ledger_path}/totals", TOTALS).where(F.col(DAY_COLUMN).isin(days)).join(counted, ARRIVED, "left_semi")
    _replace(known_holdings(totals), f"{ledger_path}/known", DAY_COLUMN)
    _replace(spark.createDataFrame(entries, made_of.schema).select("row_count", DAY_COLUMN, ARRIVED), f"{ledger_path}/batches", ARRIVED)
    return arrivals


def read_known(spark: SparkSession, ledger_path: str, as_of: dt.date | str | None = None) -> DataFrame:
    """All restated holdings, or only those known at the end of ``as_of``."""
    spark.catalog.refreshByPath(f"{ledger_path}/known")
    known = read_recorded(spark, f"{ledger_path}/known", KNOWN)
    if as_of is not None:
        day = F.lit(as_of).cast("date")
        known = known.where((F.col("known_from") <= day) & (F.col("known_until").isNull() | (F.col("known_until") > day)))
    return known.select(DAY_COLUMN, *(c for c in known.columns if c != DAY_COLUMN))
