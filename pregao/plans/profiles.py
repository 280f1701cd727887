"""Daily summaries with sketches, from which any span of days is answered without raw rows.

A day's summary holds the exact number of weights, a HyperLogLog sketch of its
tickers and a KLL sketch of its weights. Sketches can be merged, so a span costs
one small row per day, however many rows were filed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.functions.numbers import parse_weight
from pregao.session import load_table, scratch_path
from pregao.sources.raw import DAY_COLUMN, read_raw, write_raw

#: Sizes of the sketches: under 1 % standard error for tickers, about 0.3 % of the rows for quantile positions.
TICKER_BITS, WEIGHT_ITEMS = 14, 1000
SUMMARY = f"n long, tickers binary, weights binary, {DAY_COLUMN} string"


def store_daily_profiles(spark: SparkSession, raw_path: str, profiles_path: str, days: list[str] | None = None) -> None:
    """Summarise the raw rows of ``days`` (default: all), replacing what is stored for those days."""
    raw = read_raw(spark, raw_path).select(DAY_COLUMN, "cod", parse_weight("part").alias("w"))
    if days is not None:
        raw = raw.where(F.col(DAY_COLUMN).isin(days))
    daily = raw.groupBy(DAY_COLUMN).agg(
        F.count("w").alias("n"), F.hll_sketch_agg("cod", TICKER_BITS).alias("tickers"), F.kll_sketch_agg_double("w", WEIGHT_ITEMS).alias("weights")
    )
    write_raw(daily, profiles_path)


def trailing_profile(spark: SparkSession, profiles_path: str, days: int = 30) -> DataFrame:
    """Weights, tickers, median and 90th percentile over the ``days`` calendar days up to each filing day."""
    spark.catalog.refreshByPath(profiles_path)
    daily = spark.read.schema(SUMMARY).parquet(profiles_path)
    # Each summary takes part in the spans that end within the next days, where a filing day ends one.
    ends = F.sequence(F.to_date(DAY_COLUMN), F.date_add(F.to_date(DAY_COLUMN), days - 1))
    parts = daily.withColumn("end", F.explode(ends)).drop(DAY_COLUMN)
    spans = parts.join(daily.select(DAY_COLUMN), F.to_date(DAY_COLUMN) == F.col("end")).groupBy(DAY_COLUMN).agg(
        F.sum("n").alias("n"), F.hll_union_agg("tickers").alias("tickers"), F.kll_merge_agg_double(F.when(F.col("n") > 0, F.col("weights"))).alias("weights")
    )
    value = lambda p: F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("weights", F.lit(p)))
    return spans.select(
        DAY_COLUMN, "n", F.hll_sketch_estimate("tickers").cast("double").alias("tickers"), value(0.5).alias("p50"), value(0.9).alias("p90")
    )


def approx_trailing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 30 days up to each filing day of the snapshot rows, from daily summaries stored on the way."""
    root = scratch_path(spark, "profiles")
    write_raw(load_table(spark, tables_dir, "snapshot_rows"), f"{root}/raw")
    store_daily_profiles(spark, f"{root}/raw", f"{root}/profiles")
    return trailing_profile(spark, f"{root}/profiles")
