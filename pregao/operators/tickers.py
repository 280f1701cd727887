"""Tickers for rows of a feed that names only companies and share types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pregao.functions.text import canonical_company, canonical_ticker


def _share_type(c: str) -> Column:
    """First word of a share type: ``ON`` of ``ON NM``; NULL when there is none."""
    return F.nullif(F.regexp_extract(F.col(c), r"^\s*(\S+)", 1), F.lit(""))


def _named(counts: DataFrame, name: str, kind: str) -> DataFrame:
    """Adds the forms by which both feeds compare: ``company`` and ``share_type``, neither blank."""
    canonical = counts.select(name).distinct().withColumn("company", canonical_company(name)).where("company <> ''")
    return counts.join(canonical, name).withColumn("share_type", _share_type(kind)).where(F.col("share_type").isNotNull())


def map_legacy_tickers(legacy: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Every legacy row with the ticker its company and share type mostly have in the snapshot rows.

    ``candidates`` counts the distinct tickers found, 0 if none; ties go to the
    smallest ticker. Both feeds are reduced to their distinct names and types
    before they meet, so no join grows with repeated rows.
    """
    counts = snapshot.groupBy("asset", "type", canonical_ticker("cod").alias("cod")).agg(F.count(F.lit(1)).alias("n")).where("cod <> ''")
    tickers = _named(counts, "asset", "type").groupBy("company", "share_type", "cod").agg(F.sum("n").alias("n"))
    best = tickers.groupBy("company", "share_type").agg(
        F.min(F.struct(-F.col("n"), "cod"))["cod"].alias("cod"), F.count(F.lit(1)).alias("candidates")
    )
    names = _named(legacy.select("acao", "tipo").distinct(), "acao", "tipo")
    known = names.join(best, ["company", "share_type"]).select("acao", "tipo", "cod", "candidates")
    return legacy.join(known, ["acao", "tipo"], "left").select(
        "cod", *[legacy[c] for c in legacy.columns], F.coalesce("candidates", F.lit(0)).alias("candidates")
    )
