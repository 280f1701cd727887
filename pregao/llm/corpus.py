"""What the corpus operators share: table reading, row identity and batch slicing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.session import load_table, shared_root


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of documents: one row per text, with its integer ``doc_id``.

    Makes sure that the session has a folder for checkpoints.
    """
    shared_root(spark)
    return load_table(spark, tables_dir, "documents")


def identified(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``tag`` and ``text`` of each document; null text reads as empty.

    ``tag`` is a hash of id and text. Together with the id it tells apart rows
    that share an id but not a text, so results can be joined back to their
    row. Rows equal in both are one document and get one verdict.
    """
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.hash("doc_id", "text").alias("tag"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def same_document(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on ``doc_id`` and ``tag`` that also matches null ids."""
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["tag"] == right["tag"])


def held_out(fold: int) -> Column:
    """Whether a document is kept from training: crc32 of its id modulo 5 equals ``fold``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == fold, F.lit(False))


def bitmap(hashes: DataFrame, size: int) -> bytes:
    """A bit for the last bits of each ``hash``: ``size`` bits, a power of two, whatever the number of hashes."""
    place = F.col("hash").bitwiseAND(size - 1) + 1
    parts = hashes.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    found, width = {r["part"]: bytes(r["bits"]) for r in parts.collect()}, 4096
    return b"".join(found.get(k + 1, bytes(width)) for k in range(size // 8 // width))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and the offsets where each begins and ends."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches by rows so that each piece holds about ``most_bytes`` of ``column``.

    A text longer than that forms a piece of its own: texts are never cut.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        offsets = text_bytes(batch.column(column))[1]
        begin = 0
        while begin < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[begin] + most_bytes, "right")) - 1
            end = min(max(end, begin + 1), batch.num_rows)
            yield batch.slice(begin, end - begin)
            begin = end
