"""Storage notifications: which landed objects are raw Parquet, and launch decisions.

Bodies are parsed strictly, record by record, so an odd record never voids the
others. Record scans use higher-order array functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pregao.functions.json_text import notification

RAW_PREFIX = "data/"
RAW_SUFFIX = ".parquet"


def is_raw_object(key: Column, prefix: str = RAW_PREFIX, suffix: str = RAW_SUFFIX) -> Column:
    """Key under ``prefix`` ending in ``suffix``, case-sensitive, on the key as given."""
    return F.coalesce(key.startswith(prefix) & key.endswith(suffix), F.lit(False))


def landed_records(df: DataFrame, col: str = "body", id_col: str = "event_id") -> DataFrame:
    """Every notification record: (event id, 0-based position, bucket, key, sequencer)."""
    exploded = df.select(id_col, F.posexplode(notification(col)).alias("position", "__r"))
    return exploded.select(id_col, F.col("position").cast("int").alias("position"), "__r.bucket", "__r.object_key", "__r.sequencer")


def filter_landed_objects(
    df: DataFrame, col: str = "body", id_col: str = "event_id", prefix: str = RAW_PREFIX, suffix: str = RAW_SUFFIX
) -> DataFrame:
    """Records whose object key lies under ``prefix`` and ends in ``suffix``, with their position."""
    recs = landed_records(df, col, id_col)
    return recs.where(is_raw_object(F.col("object_key"), prefix, suffix)).select(
        id_col, "position", "bucket", "object_key"
    )


def trigger_decisions(
    df: DataFrame, col: str = "body", id_col: str = "event_id", prefix: str = RAW_PREFIX, suffix: str = RAW_SUFFIX
) -> DataFrame:
    """Per notification: whether it launches refinement and on which object.

    Status 500 when the body is not valid JSON, has no ``Records``, or a record
    met before the first match lacks its bucket name or object key; else 200.
    The first matching record decides; an empty list is 200 and not launched.
    """
    df, recs = df.select(id_col, notification(col).alias("__records")), F.col("__records")
    matches = F.transform(recs, lambda r: is_raw_object(r.object_key, prefix, suffix))
    first = F.array_position(matches, True)
    scanned = F.when(first > 0, first - 1).otherwise(F.size(recs))
    broken = F.filter(recs, lambda r, i: (i < scanned) & (r.bucket.isNull() | r.object_key.isNull()))
    status = F.when(recs.isNull() | (F.size(broken) > 0), F.lit(500)).otherwise(F.lit(200))
    chosen = F.when((status == 200) & (first > 0), F.element_at(recs, first.cast("int")))
    return df.select(
        id_col,
        status.cast("int").alias("status"),
        ((status == 200) & (first > 0)).alias("launched"),
        chosen.getField("bucket").alias("bucket"),
        chosen.getField("object_key").alias("object_key"),
        F.when(status == 200, F.size(recs)).cast("int").alias("records"),
    )


def filing_day(key: Column) -> Column:
    """Date that an object key names after ``data_particao=`` (``%3D`` read as ``=``), up to the next ``/``.

    NULL when that isn't a valid ``yyyy-MM-dd`` date.
    """
    text = F.regexp_extract(F.replace(key, F.lit("%3D"), F.lit("=")), r"data_particao=([^/]*)", 1)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def landing_reconciliation(matched: DataFrame, rows: DataFrame) -> DataFrame:
    """Per day: objects announced by notifications, raw rows filed, and whether one lacks the other.

    ``status`` is ``no_rows`` for a day that was only announced (a lost file),
    ``not_notified`` for one that only has rows, else ``complete``. Rows
    without a day form a row of their own.
    """
    announced = (
        matched.select(filing_day(F.col("object_key")).cast("string").alias("day"), "bucket", "object_key")
        .where(F.col("day").isNotNull())
        .distinct()
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("objects"))
    )
    filed = rows.groupBy(F.col("data_particao").alias("day")).agg(F.count(F.lit(1)).alias("row_count"))
    status = F.when(F.col("row_count").isNull(), "no_rows").when(F.col("objects").isNull(), "not_notified").otherwise("complete")
    return announced.join(filed, "day", "full").select(
        "day",
        F.coalesce("objects", F.lit(0)).alias("objects"),
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
        status.alias("status"),
    )


def landed_objects_by_day(matched: DataFrame) -> DataFrame:
    """Per bucket and filing day named in the key: matching notifications and distinct objects."""
    return (
        matched.withColumn("day", filing_day(F.col("object_key")))
        .groupBy("bucket", "day")
        .agg(F.count(F.lit(1)).alias("notifications"), F.countDistinct("object_key").alias("objects"))
    )


def landing_replay_dedupe(
    df: DataFrame, col: str = "body", id_col: str = "event_id", prefix: str = RAW_PREFIX, suffix: str = RAW_SUFFIX
) -> DataFrame:
    """One row per (bucket, key, sequencer) of matching records: first event id and delivery count."""
    recs = landed_records(df, col, id_col).where(is_raw_object(F.col("object_key"), prefix, suffix))
    return recs.groupBy("bucket", "object_key", "sequencer").agg(
        F.min(id_col).alias("first_event_id"), F.count(F.lit(1)).alias("deliveries")
    )
