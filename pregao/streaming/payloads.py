"""Streaming ingest of stored API responses into the raw zone.

Each micro-batch is parsed, stamped with its fetch times and appended under
``data_particao=<day>/ingest_batch=<id>/`` with dynamic overwrite: a replayed
batch replaces only its own folders, and later batches never touch rows an
earlier batch wrote for the same day. Invalid payloads go to a quarantine
and per-batch counts to a metrics table, both keyed by batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from pregao.operators import payloads as pl
from pregao.plans.ingest import payload_rows

INGEST_BATCH = "ingest_batch"
PAYLOAD_SCHEMA = StructType(
    [
        StructField("payload_id", LongType()),
        StructField("fetched_at", TimestampType()),
        StructField("index_code", StringType()),
        StructField("page_number", IntegerType()),
        StructField("payload", StringType()),
    ]
)


def _overwrite_batch(df: DataFrame, path: str, *keys: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)


def _ingest_batch(raw_path: str, quarantine_path: str, metrics_path: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch = batch.persist()
        try:
            keys = pl.record_key_order(batch, key_order=pl.RECORD_KEYS)
            tag = F.lit(batch_id).cast("bigint")
            _overwrite_batch(pl.invalid_payloads(batch).withColumn(INGEST_BATCH, tag), quarantine_path, INGEST_BATCH)
            rows = payload_rows(batch, keys).withColumn(INGEST_BATCH, tag)
            _overwrite_batch(rows, raw_path, "data_particao", INGEST_BATCH)
            counts = pl.ingest_counts(batch, keys=keys).withColumn(INGEST_BATCH, tag)
            _overwrite_batch(counts, metrics_path, INGEST_BATCH)
        finally:
            batch.unpersist()

    return run


def start_payload_ingest(
    spark: SparkSession,
    source_path: str,
    raw_path: str,
    quarantine_path: str,
    metrics_path: str,
    checkpoint: str,
    schema: StructType = PAYLOAD_SCHEMA,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start ingesting payload files landing under ``source_path``.

    Without ``processing_time`` the query ingests everything unread and stops.
    """
    stream = spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet").parquet(source_path)
    writer = stream.writeStream.foreachBatch(_ingest_batch(raw_path, quarantine_path, metrics_path)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def read_stream_raw(spark: SparkSession, raw_path: str) -> DataFrame:
    """The raw zone written by payload streams, without the batch folder column.

    Batches may carry different record keys, so file schemas are merged.
    """
    df = spark.read.option("mergeSchema", "true").option("pathGlobFilter", "*.parquet").parquet(raw_path)
    day = F.col("data_particao").cast("string")
    cols = [c for c in df.columns if c not in ("data_processamento", "data_particao", INGEST_BATCH)]
    ordered = [k for k in pl.RECORD_KEYS if k in cols] + [c for c in cols if c not in pl.RECORD_KEYS]
    return df.select(*ordered, "data_processamento", day.alias("data_particao"))
