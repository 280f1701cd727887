"""Ticker time series across filing days.

Every window here runs on data already aggregated to one row per ticker and
day, so a partition holds at most one row per filing day, however skewed the
raw rows are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pregao.functions.numbers import parse_weight
from pregao.operators.prices import daily_price_returns


def ticker_history(rows: DataFrame) -> DataFrame:
    """Per ticker: first and last filing day, days present, rows, distinct names and types."""
    return (
        rows.where(F.col("cod").isNotNull())
        .groupBy("cod")
        .agg(
            F.try_to_date(F.min("data_particao"), "yyyy-MM-dd").alias("first_day"),
            F.try_to_date(F.max("data_particao"), "yyyy-MM-dd").alias("last_day"),
            F.countDistinct("data_particao").alias("days_present"),
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("asset").alias("assets"),
            F.countDistinct("type").alias("types"),
        )
    )


def _day_steps(days: DataFrame) -> DataFrame:
    """(data_particao, prev_day) for each distinct filing day after the first.

    The input is the distinct filing days, a calendar-bounded set (a few
    hundred per year), so ordering it in one window partition is cheap.
    """
    w = Window.orderBy("data_particao")
    return days.select("data_particao", F.lag("data_particao").over(w).alias("prev_day")).where(
        F.col("prev_day").isNotNull()
    )


def membership_changes(rows: DataFrame) -> DataFrame:
    """Tickers entering and leaving the universe from one filing day to the previous one."""
    present = rows.where(F.col("cod").isNotNull()).select("data_particao", "cod").distinct()
    steps = _day_steps(rows.select("data_particao").distinct())
    prev_present = present.select(F.col("data_particao").alias("prev_day"), "cod")
    entered = (
        present.join(steps, "data_particao")
        .join(prev_present, ["prev_day", "cod"], "left_anti")
        .select("data_particao", "cod", F.lit("entered").alias("change"))
    )
    left = (
        prev_present.join(steps, "prev_day")
        .join(present, ["data_particao", "cod"], "left_anti")
        .select("data_particao", "cod", F.lit("left").alias("change"))
    )
    return entered.unionByName(left)


def weight_day_over_day(rows: DataFrame) -> DataFrame:
    """Per ticker and filing day: mean weight and its change from the ticker's previous day."""
    daily = (
        rows.where(F.col("cod").isNotNull())
        .groupBy("cod", "data_particao")
        .agg(F.avg(parse_weight("part")).alias("weight"))
    )
    w = Window.partitionBy("cod").orderBy("data_particao")
    prev_weight = F.lag("weight").over(w)
    return daily.select(
        "cod",
        "data_particao",
        "weight",
        F.lag("data_particao").over(w).alias("prev_day"),
        prev_weight.alias("prev_weight"),
        (F.col("weight") - prev_weight).alias("change"),
    )


def top_weighted_holdings(rows: DataFrame, n: int = 10) -> DataFrame:
    """Per filing day, the ``n`` tickers with the largest summed weight (ties by ticker).

    Sums are rounded to nine decimals before they are compared: weights have
    fewer, so equal totals tie whatever the order in which they were added.
    """
    totals = (
        rows.where(F.col("cod").isNotNull())
        .groupBy("data_particao", "cod")
        .agg(F.round(F.sum(parse_weight("part")), 9).alias("weight_total"))
        .where(F.col("weight_total").isNotNull())
    )
    w = Window.partitionBy("data_particao").orderBy(F.col("weight_total").desc(), F.col("cod").asc())
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("data_particao", "rank", "cod", "weight_total")
    )


def class_transitions(daily_refined: DataFrame) -> DataFrame:
    """Holdings whose weight class changed from their previous filing day with a row."""
    holding = ["cod", "nome_empresa", "tipo_acao"]
    w = Window.partitionBy(*holding).orderBy("data_particao")
    steps = daily_refined.select(
        "data_particao",
        *holding,
        F.lag("data_particao").over(w).alias("prev_day"),
        F.lag("classificacao_peso").over(w).alias("prev_class"),
        "classificacao_peso",
    )
    return steps.where(
        F.col("prev_day").isNotNull() & ~F.col("prev_class").eqNullSafe(F.col("classificacao_peso"))
    )


def portfolio_daily_return(rows: DataFrame, prices: DataFrame) -> DataFrame:
    """Per filing day: the tickers' price returns, weighted by each one's last weight from before that day.

    A ticker counts on a day when it has a return then and a weight on an
    earlier day. The return is NULL when the weights add up to zero.
    """
    weights = weight_day_over_day(rows).select("cod", "data_particao", "weight")
    returns = daily_price_returns(prices).select("cod", "data_particao", "daily_return")
    before = Window.partitionBy("cod").orderBy("data_particao").rowsBetween(Window.unboundedPreceding, -1)
    days = returns.join(weights, ["cod", "data_particao"], "full").where(F.col("data_particao").isNotNull())
    held = days.withColumn("weight", F.last("weight", ignorenulls=True).over(before)).dropna(subset=["daily_return", "weight"])
    total = F.sum("weight")
    return held.groupBy("data_particao").agg(
        F.count(F.lit(1)).alias("holdings"),
        total.alias("weight_total"),
        F.when(total != 0, F.try_divide(F.sum(F.col("weight") * F.col("daily_return")), total)).alias("portfolio_return"),
    )
