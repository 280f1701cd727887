"""Find benchmark questions in documents, also after numbers, names and units were changed.

Texts are reduced to templates: numbers, names and units become typed
placeholders. Windows of template words are hashed and joined with those of the
benchmark. A window counts if its slots are consistent: wherever the benchmark
repeats a value, the document repeats the value that took its place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.llm.corpus import bitmap, documents, identified, slices
from pregao.session import load_table

#: Template words in a window, the fewest a shorter question may have, and how many must be no placeholders.
WINDOW, SHORTEST, LITERALS = 10, 6, 5
NUMBER = re.compile(r"[$€£+-]?\d[\d.,:/]*%?")
#: Words that are units when they follow a number.
UNITS = frozenset(
    "km m cm mm mi miles mile ft feet inch inches kg g mg lb lbs pounds pound oz l ml litres liters gallons "
    "s sec seconds min minutes h hours hour days day weeks months years year mph kph km/h percent dollars euros cents".split()
)
EDGES = ".,;:!?\"'()[]{}|*#&<>«»“”¿¡…"
#: Bits of the filter that spares the join most windows; it has 2 MB at any size of the benchmark.
FILTER = 1 << 24
#: An odd factor for rolling hashes, and its inverse.
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)


class _Words(dict):
    """Template hash, placeholder flag and plain form of each word, worked out once."""

    def __missing__(self, word: str) -> tuple[int, bool, str]:
        if len(self) > 500_000:
            self.clear()
        plain = word.strip(EDGES)
        if not plain:
            found = (0, False, "")
        elif NUMBER.fullmatch(plain):
            found = (3, True, plain)
        elif plain[0].isupper() and (plain[1:].islower() or len(plain) == 1):
            found = (5, True, plain.lower())
        else:
            found = (xxhash.xxh3_64_intdigest(plain.lower()) | 1, False, plain.lower())
        self[word] = found
        return found


def template(text: str, known: _Words) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Hash and placeholder flag of each template word, and the words themselves."""
    entries = [e for e in map(known.__getitem__, text.split()) if e[0]]
    hashes = np.fromiter((e[0] for e in entries), np.uint64, len(entries))
    slots = np.fromiter((e[1] for e in entries), bool, len(entries))
    plain = [e[2] for e in entries]
    for at in np.flatnonzero(hashes == 3)[::-1] + 1:
        if at < len(plain) and plain[at] in UNITS:
            hashes[at], slots[at] = 7, True
    return hashes, slots, plain


def windows(hashes: np.ndarray, slots: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each window of ``size`` template words, and whether enough of it is no placeholder."""
    with np.errstate(over="ignore"):
        powers = np.full(len(hashes), _STEP, np.uint64).cumprod()
        sums = np.r_[np.uint64(0), (hashes * powers).cumsum(dtype=np.uint64)]
        back = np.full(len(hashes), _BACK, np.uint64).cumprod()[: len(hashes) - size + 1]
        mixed = (sums[size:] - sums[:-size]) * back + np.uint64(size)
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
        mixed ^= mixed >> np.uint64(27)
    filled = np.r_[0, (~slots).cumsum()]
    return mixed.view(np.int64), filled[size:] - filled[:-size] >= min(LITERALS, size)


def template_windows(docs: DataFrame, sizes: list[int] | None = None, allowed: bytes | None = None) -> DataFrame:
    """Windows of each text: ``doc_id``, ``tag``, ``at`` (word position), ``hash`` and ``slots``, the values in order.

    Without ``sizes`` a text has windows of ``WINDOW`` words, or one of its
    own length if it is shorter. ``allowed`` is a bitmap of hashes; windows
    outside it are left out.
    """
    schema = "doc_id long, tag int, size int, at int, hash long, slots array<string>"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, bitmap = _Words(), None if allowed is None else np.frombuffer(allowed, np.uint8)
        for batch in slices(batches, "text"):
            rows = []
            for doc_id, tag, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "tag", "text"))):
                hashes, slots, plain = template(text, known)
                for size in sizes or [min(WINDOW, len(plain))]:
                    if size < SHORTEST or size > len(plain):
                        continue
                    found, good = windows(hashes, slots, size)
                    if bitmap is not None:
                        bit = found & (FILTER - 1)
                        good &= (bitmap[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
                    for at in np.flatnonzero(good).tolist():
                        values = [plain[k] for k in range(at, at + size) if slots[k]]
                        rows.append((doc_id, tag, size, at, int(found[at]), values))
            columns = list(zip(*rows)) or [[]] * 6
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.string())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "tag", "size", "at", "hash", "slots"])

    return identified(docs).mapInArrow(find, schema)


def _pattern(slots: Column) -> Column:
    """Where each slot's value occurs first: windows with equal patterns repeat their values alike."""
    return F.transform(slots, lambda v: F.array_position(slots, v).cast("int"))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold benchmark text: one row per ``doc_id``, ``tag`` and ``item_id``.

    ``n_windows`` counts matching windows and ``changed`` tells whether slot
    values differ from the benchmark's. Every window is judged by itself, so a
    deviating value costs only the windows that hold it. It belongs to an item
    with the same values, or else to one whose repeated values it repeats. If
    there are several, the smallest id is reported, so common phrasings don't
    multiply. Null and empty texts match nothing; questions under ``SHORTEST``
    words are too short to tell.
    """
    items = template_windows(benchmark.select(F.col("item_id").alias("doc_id"), "text"))
    place = F.struct(F.col("doc_id").alias("item_id"), F.col("at").alias("item_at"))
    equal = items.groupBy("hash", "slots", "size").agg(F.min(place).alias("equal")).checkpoint()
    # a window has few slots, so a hash has few patterns however many items share it
    alike = equal.groupBy("hash", _pattern(F.col("slots")).alias("pattern")).agg(F.min("equal").alias("item"))
    alike = alike.groupBy("hash").agg(F.collect_list(F.struct("item", "pattern")).alias("alike")).checkpoint()
    sizes = sorted(r["size"] for r in equal.select("size").distinct().collect())
    found = template_windows(docs, sizes or [WINDOW], bitmap(alike, FILTER)).drop("size").join(alike, "hash")
    repeats = lambda x: F.transform(x["pattern"], lambda k: F.get("slots", k - 1)) == F.col("slots")
    other = F.array_min(F.transform(F.filter("alike", repeats), lambda x: x["item"]))
    matched = found.withColumn("other", other).filter("other IS NOT NULL").join(equal.drop("size"), ["hash", "slots"], "left")
    runs = matched.select("doc_id", "tag", "at", F.coalesce("equal", "other").alias("item"), F.col("equal").isNull().alias("changed"))
    return (
        runs.groupBy("doc_id", "tag", "item.item_id", (F.col("at") - F.col("item.item_at")).alias("shift"))
        .agg(F.count_distinct("at").alias("n_windows"), F.max("changed").alias("changed"))
        .groupBy("doc_id", "tag", "item_id")
        .agg(F.sum("n_windows").alias("n_windows"), F.min("changed").alias("changed"))
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark text, with their columns unchanged."""
    leaks = find_leaks(docs, benchmark).select(F.col("doc_id").alias("id"), F.col("tag").alias("t")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("d"), F.hash("doc_id", "text").alias("h"))
    return rows.join(leaks, F.col("d").eqNullSafe(F.col("id")) & (F.col("h") == F.col("t")), "left_anti").select("row.*")


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and the benchmark items they hold."""
    found = find_leaks(documents(spark, tables_dir), load_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "item_id", "n_windows", "changed")
