"""Newly landed raw files, each passed on once, however often its notification is delivered.

What was passed on is stored by the day of the event, and that store is the only
memory: it outlives restarts, and a batch opens only the days that its own
notifications name. A delivery counts for some days after the event; from then
on nothing reads that day again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pregao.functions.json_text import notification
from pregao.operators.events import is_raw_object
from pregao.session import read_recorded
from pregao.streaming.events import event_stream

FILE = ("bucket", "object_key", "sequencer", "event_time")
PASSED = "bucket string, object_key string, sequencer string, event_time timestamp, event_day date, batch long"
LATE = "event_id long, received_at timestamp, bucket string, object_key string, sequencer string, event_time timestamp, batch long"


def landed_deliveries(events: DataFrame) -> DataFrame:
    """Each notification record of a raw file with its time; NULL where that is missing or can't be read."""
    records = events.select("event_id", "received_at", F.explode(notification("body")).alias("r"))
    found = records.select("event_id", "received_at", "r.bucket", "r.object_key", "r.sequencer", F.expr("try_cast(r.event_time AS TIMESTAMP)").alias("event_time"))
    return found.where(is_raw_object(F.col("object_key")))


def _replace(df: DataFrame, path: str, *keys: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)


def _pass_on(passed_path: str, late_path: str, days: int):
    def run(events: DataFrame, batch: int) -> None:
        spark, number = events.sparkSession, F.lit(batch).cast("long").alias("batch")
        deliveries = landed_deliveries(events)
        in_time = F.coalesce(F.col("received_at") <= F.col("event_time") + F.expr(f"INTERVAL {days} DAYS"), F.lit(False))
        _replace(deliveries.where(~in_time).select("*", number), late_path, "batch")
        files = deliveries.where(in_time).select(*FILE, F.to_date("event_time").alias("event_day")).distinct().persist()
        try:
            named = [r[0] for r in files.select("event_day").distinct().collect()]
            # A batch that is run again must not meet its own rows.
            passed = read_recorded(spark, passed_path, PASSED).where(F.col("event_day").isin(named) & (F.col("batch") != batch)).alias("p")
            same = [F.col(f"p.{c}").eqNullSafe(files[c]) for c in FILE]
            _replace(files.join(passed, same, "left_anti").select("*", number), passed_path, "event_day", "batch")
        finally:
            files.unpersist()

    return run


def start_new_objects(
    spark: SparkSession, source_path: str, passed_path: str, late_path: str, checkpoint: str, days: int = 7, processing_time: str | None = None
) -> StreamingQuery:
    """Pass each landed file on once, if a notification came within ``days`` of the event.

    Other deliveries are reported at ``late_path``. The order of arrival, the
    split into batches and repeated batches don't change the result. Without
    ``processing_time`` the query takes everything unread and stops.
    """
    writer = event_stream(spark, source_path).writeStream.foreachBatch(_pass_on(passed_path, late_path, days))
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def read_new_objects(spark: SparkSession, passed_path: str) -> DataFrame:
    spark.catalog.refreshByPath(passed_path)
    return read_recorded(spark, passed_path, PASSED).select(*FILE)
