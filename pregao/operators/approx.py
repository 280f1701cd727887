"""Cheap estimates for very large raw zones: sketches instead of exact distincts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.functions.numbers import parse_weight


def approx_distinct_tickers(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per filing day, a HyperLogLog++ estimate of the distinct non-NULL tickers."""
    return rows.groupBy("data_particao").agg(
        F.approx_count_distinct("cod", rsd=rsd).cast("double").alias("tickers")
    )


def approx_weight_quantiles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per sector: exact count of readable weights and sketch-based 50/90/99th percentiles.

    ``percentile_approx`` keeps a bounded summary per group (rank error about
    1/accuracy) and always returns a value that occurs in the data.
    """
    w = parse_weight("part")
    q = F.percentile_approx(w, [0.5, 0.9, 0.99], accuracy)
    return (
        rows.where(w.isNotNull())
        .groupBy("segment")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
        .select("segment", "n", *[F.col("__q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
    )


def heavy_tickers(rows: DataFrame, min_share: float = 0.0175) -> DataFrame:
    """Tickers (NULL included) holding at least ``min_share`` of all rows, with their share.

    Per-ticker counts are partial-aggregated on the map side, so even a ticker
    with a third of the rows costs one counter per task; the total is a count
    of the same scan.
    """
    total = rows.count()
    counts = rows.groupBy("cod").agg(F.count(F.lit(1)).alias("n"))
    denominator = float(max(total, 1))
    return counts.where(F.col("n") >= F.lit(min_share * total)).select(
        "cod", (F.col("n") / F.lit(denominator)).alias("share")
    )
