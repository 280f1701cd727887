"""Data-quality reports over raw snapshot rows.

All of them are one or two ``groupBy`` stages with map-side partial
aggregation, so a ticker or day holding a large share of the rows is
collapsed before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pregao.functions.numbers import coerce_number, parse_quantity, parse_weight
from pregao.functions.text import canonical_company, canonical_ticker


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _off_day(stamp: str = "data_processamento", day: str = "data_particao") -> Column:
    """Row filed under a day other than its ingest stamp's date."""
    return F.date_format(F.col(stamp), "yyyy-MM-dd") != F.col(day)


def snapshot_totals(rows: DataFrame) -> DataFrame:
    """Per ingest run (filing day, stamp): rows, tickers, summed weight, largest running weight."""
    return rows.groupBy("data_particao", "data_processamento").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("cod").alias("tickers"),
        F.sum(parse_weight("part")).alias("weight_sum"),
        F.max(parse_weight("partAcum")).alias("max_running_weight"),
    )


def segment_weight_totals(rows: DataFrame) -> DataFrame:
    """Per filing day and sector: rows, distinct tickers, summed weight and quantity."""
    return rows.groupBy("data_particao", "segment").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("cod").alias("tickers"),
        F.sum(parse_weight("part")).alias("weight_total"),
        F.sum(parse_quantity("theoricalQty")).alias("quantity_total"),
    )


def dedupe_rows(rows: DataFrame, copies: str = "copies") -> DataFrame:
    """One row per distinct row over all columns (NULLs equal), with its number of copies."""
    return rows.groupBy(*[F.col(f"`{c}`") for c in rows.columns]).agg(F.count(F.lit(1)).alias(copies))


def daily_completeness(rows: DataFrame) -> DataFrame:
    """Per filing day: volume, runs, missing tickers, unreadable numbers, duplicates, off-day stamps.

    Rows are first collapsed to distinct rows with copy counts (one shuffle on
    the full row), then summed per day; duplicates are copies beyond the first.
    """
    distinct = dedupe_rows(rows, "__copies")
    copies = F.col("__copies")
    return distinct.groupBy("data_particao").agg(
        F.sum(copies).alias("rows"),
        F.countDistinct("data_processamento").alias("runs"),
        F.sum(F.when(F.col("cod").isNull(), copies).otherwise(0)).alias("null_cod"),
        F.sum(F.when(F.col("part").isNotNull() & parse_weight("part").isNull(), copies).otherwise(0)).alias(
            "bad_weight"
        ),
        F.sum(
            F.when(F.col("theoricalQty").isNotNull() & parse_quantity("theoricalQty").isNull(), copies).otherwise(0)
        ).alias("bad_quantity"),
        (F.sum(copies) - F.count(F.lit(1))).alias("duplicate_rows"),
        F.sum(F.when(_off_day(), copies).otherwise(0)).alias("off_day_rows"),
    )


def latest_run_per_day(rows: DataFrame) -> DataFrame:
    """Rows of each filing day's latest ingest run, as a rerun would leave the day folder.

    The per-day maximum stamp is tiny (one row per day), so the semi join back
    onto the rows is broadcast by adaptive execution instead of shuffling rows.
    """
    latest = rows.groupBy("data_particao").agg(F.max("data_processamento").alias("data_processamento"))
    return rows.join(latest, ["data_particao", "data_processamento"], "left_semi").select(*rows.columns)


def late_rows_report(rows: DataFrame) -> DataFrame:
    """Rows filed under another day than their stamp's date, per (filing day, stamp date)."""
    late = rows.where(_off_day()).withColumn("stamp_date", F.to_date("data_processamento"))
    report = late.groupBy("data_particao", "stamp_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("data_processamento").alias("first_stamp"),
        F.max("data_processamento").alias("last_stamp"),
    )
    return report.select(
        "data_particao",
        "stamp_date",
        "rows",
        F.datediff("stamp_date", F.try_to_date("data_particao", "yyyy-MM-dd")).alias("days_late"),
        "first_stamp",
        "last_stamp",
    )


def _audit_rows(table: str, df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """One aggregation over ``df`` giving (table, column, rows, nulls, parsed, unparsable) rows."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for name, parsed in rules.items():
        c = F.col(f"`{name}`")
        aggs.append(_count_if(c.isNull()).alias(f"{name}__nulls"))
        aggs.append(_count_if(c.isNotNull() & parsed.isNotNull()).alias(f"{name}__parsed"))
    wide = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.col("rows"),
            F.col(f"`{name}__nulls`").alias("nulls"),
            F.col(f"`{name}__parsed`").alias("parsed"),
            (F.col("rows") - F.col(f"`{name}__nulls`") - F.col(f"`{name}__parsed`")).alias("unparsable"),
        )
        for name in rules
    ]
    return wide.select(F.inline(F.array(*entries)))


def number_parse_audit(snapshot: DataFrame, prices: DataFrame, legacy: DataFrame) -> DataFrame:
    """Missing, readable and unreadable counts of each numeric source column, by its rule."""
    price_cols = ["prcAbert", "prcFchmt", "prcMax", "prcMin", "voltot"]
    peso = F.col("peso")
    parts = [
        _audit_rows(
            "snapshot_rows",
            snapshot,
            {
                "part": parse_weight("part"),
                "partAcum": parse_weight("partAcum"),
                "theoricalQty": parse_quantity("theoricalQty"),
            },
        ),
        _audit_rows("price_rows", prices, {c: coerce_number(c) for c in price_cols}),
        _audit_rows(
            "legacy_snapshot_rows",
            legacy,
            {"peso": F.when(~F.isnan(peso), peso), "qtd": F.col("qtd")},
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ticker_variant_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Ticker spellings differing from their canonical form only by edge blanks or case.

    Each table is reduced to one row per distinct ticker before the self join,
    so the join works on the ticker vocabulary, not on rows.
    """
    out = None
    for name, df in tables.items():
        counts = df.where(F.col("cod").isNotNull()).groupBy("cod").agg(F.count(F.lit(1)).alias("rows"))
        variants = counts.withColumn("canonical", canonical_ticker("cod")).where(F.col("canonical") != F.col("cod"))
        exact = counts.select(F.col("cod").alias("canonical"), F.col("rows").alias("canonical_rows"))
        part = variants.join(exact, "canonical", "left").select(
            F.lit(name).alias("table_name"),
            "cod",
            "canonical",
            "rows",
            F.coalesce("canonical_rows", F.lit(0)).cast("bigint").alias("canonical_rows"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def company_name_variants(rows: DataFrame) -> DataFrame:
    """Company names that differ only in Unicode form, case or spacing, per canonical name.

    Rows are counted per distinct raw name first; only those distinct names
    pass through the Python normaliser.
    """
    names = rows.where(F.col("asset").isNotNull()).groupBy("asset").agg(F.count(F.lit(1)).alias("n"))
    canon = names.withColumn("canonical", canonical_company("asset"))
    return (
        canon.groupBy("canonical")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows"))
        .where(F.col("variants") > 1)
    )
