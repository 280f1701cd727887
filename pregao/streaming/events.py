"""Storage notifications filtered and decided as they arrive.

Both are stateless per event, so the Parquet file sink gives exactly-once
output: its metadata log and the checkpoint advance together, and readers of
the sink see only committed batches, however often a batch is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from pregao.operators import events

EVENT_TABLE_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("body", StringType()),
    ]
)


def _start(out: DataFrame, sink_path: str, checkpoint: str, processing_time: str | None) -> StreamingQuery:
    writer = out.writeStream.format("parquet").option("path", sink_path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def event_stream(spark: SparkSession, source_path: str, schema: StructType = EVENT_TABLE_SCHEMA) -> DataFrame:
    return spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet").parquet(source_path)


def start_landing_filter(
    spark: SparkSession, source_path: str, sink_path: str, checkpoint: str, processing_time: str | None = None
) -> StreamingQuery:
    """Emit each matching raw-Parquet notification record once, into a Parquet sink."""
    return _start(events.filter_landed_objects(event_stream(spark, source_path)), sink_path, checkpoint, processing_time)


def start_trigger_decisions(
    spark: SparkSession, source_path: str, sink_path: str, checkpoint: str, processing_time: str | None = None
) -> StreamingQuery:
    """Emit the launch decision of each arriving notification once, into a Parquet sink."""
    return _start(events.trigger_decisions(event_stream(spark, source_path)), sink_path, checkpoint, processing_time)
