"""Remove long repeated passages, byte for byte, by prefix-free parsing.

A rolling hash picks trigger positions that depend on nearby bytes only, so
repeated text is cut into the same phrases wherever it occurs. The phrases form
a dictionary, and a passage is named by the end of a phrase and what follows it.
Sorting the corpus' suffixes would bring equal passages together; as only their
first ``LENGTH`` bytes matter here, grouping by name does that without an order.
Whole phrases are settled at once, and only where repeated text begins or ends
are single positions named.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.llm.corpus import bitmap, documents, slices, text_bytes
from pregao.session import settled, short_lived_shuffles

#: Bytes of a passage that count as repeated.
LENGTH = 200
#: Bytes that decide whether a position is a trigger; one in 32 is.
TRIGGER, SHARE = 12, 5
#: Bits of the filter for ids that several rows share.
SHARED = 1 << 18
_STEP = 0x9E3779B97F4A7C15
_TABLE = np.random.default_rng(11).integers(0, 1 << 64, 256, np.uint64)


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the rolling hash's factor and of its inverse."""
    return tuple(np.r_[np.uint64(1), np.full(size, x, np.uint64).cumprod(dtype=np.uint64)] for x in (_STEP, pow(_STEP, -1, 1 << 64)))


class Parse:
    """The phrases of some texts: ranges of passage starts that share their first trigger.

    ``low`` and ``high`` bound the starts, in bytes from the beginning of all
    texts; ``begin`` and ``end`` bound the bytes that all passages of the range
    share. Passages without a trigger form ranges of their own.
    """

    def __init__(self, texts: pa.Array, length: int):
        self.raw, self.ends = text_bytes(texts)
        size, self.length, half = len(self.raw), length, length // 2
        up, self.back = _powers(1 << max(20, size.bit_length()))
        self.sums = np.r_[np.uint64(0), (_TABLE[self.raw] * up[:size]).cumsum(dtype=np.uint64)]
        at = np.arange(max(0, size - TRIGGER + 1))
        at = at[self.name(at, at + TRIGGER) >> np.uint64(64 - SHARE) == 0]
        text = np.searchsorted(self.ends, at, "right") - 1
        inside = at + TRIGGER <= self.ends[text + 1]
        at, text = at[inside], text[inside]
        first, last = self.ends[text], self.ends[text + 1] - length
        before = np.r_[-1, at[:-1]]
        low = np.maximum(np.maximum(before + 1, first), at + TRIGGER - length)
        high = np.minimum(at, last)
        # passages that begin up to half a length before their trigger share what follows it, others what precedes it
        near, far = (np.maximum(low, at - half), high, at, at + half), (low, np.minimum(high, at - half - 1), at - half, at)
        ranges = [np.concatenate(x) for x in zip(near, far)]
        ranges = [x[ranges[0] <= ranges[1]] for x in ranges]
        change = np.zeros(size + 1, np.int32)
        whole = np.flatnonzero(np.diff(self.ends) >= length)
        for where, step in ((self.ends[whole], 1), (self.ends[whole + 1] - length + 1, -1), (ranges[0], -1), (ranges[1] + 1, 1)):
            np.add.at(change, where, step)
        single = np.flatnonzero(change.cumsum() > 0)
        self.alone = np.r_[np.zeros(len(ranges[0]), bool), np.ones(len(single), bool)]
        self.low, self.high, self.begin, self.end = (np.r_[a, b] for a, b in zip(ranges, (single, single, single, single + length)))
        self.text = np.searchsorted(self.ends, self.low, "right") - 1
        self.start = (self.low - self.ends[self.text]).astype(np.int32)

    def name(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit name of the bytes between positions."""
        found = (self.sums[end] - self.sums[begin]) * self.back[begin]
        found = (found ^ (found >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return found ^ (found >> np.uint64(29))

    def listed(self, starts: pa.Array) -> np.ndarray:
        """Which ranges are in the list of each text."""
        lists = starts.fill_null([]) if starts.null_count else starts
        given = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
        return np.isin(self.low, self.ends[given] + lists.flatten().to_numpy(zero_copy_only=False))


def _rows(batch: pa.RecordBatch, text: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    where = pa.array(text)
    made = {k: pa.array(v.view(np.int64) if v.dtype == np.uint64 else v) for k, v in columns.items()}
    return pa.RecordBatch.from_pydict({"id": batch.column("id").take(where), "tag": batch.column("tag").take(where), **made})


def _shared(length: int):
    """Name of what the passages of each range share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1_000_000):
            p = Parse(batch.column("text"), length)
            yield _rows(batch, p.text, start=p.start, name=p.name(p.begin, p.end))

    return run


def _phrases(length: int):
    """For ranges whose shared part is repeated, its name and that of the whole range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1_000_000):
            p = Parse(batch.column("text"), length)
            k = np.flatnonzero(~p.alone & ~p.listed(batch.column("once")))
            yield _rows(batch, p.text[k], start=p.start[k], name=p.name(p.begin[k], p.end[k]), whole=p.name(p.low[k], p.high[k] + length))

    return run


def _positions(p: Parse, k: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every start in the ranges ``k``, with its text."""
    sizes = p.high[k] - p.low[k] + 1
    at = np.repeat(p.low[k] - np.r_[0, sizes.cumsum()[:-1]], sizes) + np.arange(sizes.sum()) if len(k) else np.empty(0, np.int64)
    return at, np.repeat(p.text[k], sizes)


def _passages(length: int):
    """Name of every passage in the listed ranges; it counts twice if the whole range occurs again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1_000_000):
            p = Parse(batch.column("text"), length)
            for column, copies in (("alone", 1), ("copied", 2)):
                at, text = _positions(p, np.flatnonzero(p.listed(batch.column(column))))
                start = (at - p.ends[text]).astype(np.int32)
                yield _rows(batch, text, start=start, name=p.name(at, at + length), copies=np.full(len(at), copies, np.int32))

    return run


def _removal(length: int):
    """Each text's bytes without the repeated passages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1_000_000):
            p = Parse(batch.column("text"), length)
            at, _ = _positions(p, np.flatnonzero(~p.listed(batch.column("once"))))
            lists = batch.column("single").fill_null([])
            given = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
            repeated = np.zeros(len(p.raw) + 1, bool)
            repeated[at] = True
            repeated[p.ends[given] + lists.flatten().to_numpy(zero_copy_only=False)] = False
            change, at = np.zeros(len(p.raw) + 1, np.int32), np.flatnonzero(repeated)
            change[at] += 1
            change[at + length] -= 1
            gone = change.cumsum()[:-1] > 0
            rows = []
            for a, b in zip(p.ends[:-1], p.ends[1:]):
                out = gone[a:b]
                rows.append((b - a, out.sum(), (out[1:] & ~out[:-1]).sum() + out[:1].sum(), p.raw[a:b][~out].tobytes()))
            columns = [pa.array(list(c), k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return run


def _unrepeated(names: DataFrame, as_name: str) -> DataFrame:
    """For each text the starts whose name occurs nowhere else. Counts are added up before the shuffle."""
    where = [F.max(c).alias(c) for c in ("id", "tag", "start")]
    once = names.groupBy("name").agg(F.sum("copies").alias("n"), *where).filter("n = 1")
    return once.groupBy("id", "tag").agg(F.collect_list("start").alias(as_name))


def _told_apart(docs: DataFrame) -> DataFrame:
    """``id``, ``tag``, ``doc_id`` and ``text``, where ``tag`` is zero unless several rows may share the id.

    Names carry id and tag through every shuffle, and zeros compress well.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id"), "doc_id", "text")
    shared = bitmap(rows.groupBy("id").count().filter("count > 1").select(F.xxhash64("id").alias("hash")), SHARED)
    place = F.xxhash64("id").bitwiseAND(SHARED - 1)
    byte = F.substring(F.lit(shared), (F.floor(place / 8) + 1).cast("int"), F.lit(1))
    marked = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), place.bitwiseAND(7).cast("int")) == 1
    tag = F.when(marked, F.hash("doc_id", "text")).otherwise(0) if any(shared) else F.lit(0)
    return rows.select("id", tag.alias("tag"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte covered by a passage of ``length`` bytes that also starts elsewhere.

    Columns: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs) and ``kept``, the remaining bytes. Passages never cross
    documents; null texts are empty. Repeated rows repeat each other.
    """
    with short_lived_shuffles(docs.sparkSession):
        return _remove_repeats(_told_apart(docs), length)


def _remove_repeats(texts: DataFrame, length: int) -> DataFrame:
    # the lists of starts are small; storing them lets the shuffles of each step go before the next
    names = texts.mapInArrow(_shared(length), "id long, tag int, start int, name long").withColumn("copies", F.lit(1))
    known = texts.join(settled(_unrepeated(names, "once"), "unrepeated-ranges"), ["id", "tag"], "left")
    phrases = known.mapInArrow(_phrases(length), "id long, tag int, start int, name long, whole long")
    # equal ranges need one spokesman, and none if all ranges with this shared part are equal
    classes = phrases.groupBy("name", "whole").agg(F.max(F.struct("id", "tag", "start")).alias("at"), (F.count("*") > 1).alias("again"))
    differing = classes.groupBy("name").agg(F.count("*").alias("n")).filter("n > 1").select("name")
    spoken = classes.join(differing, "name", "left_semi").select("at.*", "again")
    mixed = spoken.groupBy("id", "tag").agg(
        F.collect_list(F.when(~F.col("again"), F.col("start"))).alias("alone"), F.collect_list(F.when(F.col("again"), F.col("start"))).alias("copied")
    )
    passages = texts.join(settled(mixed, "mixed-ranges"), ["id", "tag"]).mapInArrow(_passages(length), "id long, tag int, start int, name long, copies int")
    return known.join(settled(_unrepeated(passages, "single"), "unrepeated-passages"), ["id", "tag"], "left").mapInArrow(
        _removal(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what remains."""
    found = remove_repeats(documents(spark, tables_dir))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
