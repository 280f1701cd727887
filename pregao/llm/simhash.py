"""Near-duplicate documents by SimHash fingerprints.

Fingerprints of 64 bits are compared exactly, in tiles of numpy arrays:
exclusive-or, count the bits, and skip tile pairs whose population counts
already differ by more than the radius. Two fingerprints at most two bits
apart agree in at least two of four 16-bit blocks, so only fingerprints that
share two blocks need to meet; this loses no link. Links join into groups by
repeated star contraction on the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.llm.corpus import documents, identified

SHINGLE = 3
RADIUS = 2
#: Fingerprints in one tile, and in one group before it is dealt out over several tasks.
TILE, GROUP = 1024, 16_384


def _fingerprint(text: str, size: int) -> int:
    """Majority bits of the hashes of all shingles, repeats included."""
    words = text.encode().lower().split()
    if not words:
        return 0
    line, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]).tolist()
    size = min(size, len(words))
    begins, total, ones = [0, *ends], len(words) - size + 1, np.zeros(64, np.int64)
    for at in range(0, total, 65_536):
        last = min(at + 65_536, total)
        hashes = [xxhash.xxh64_intdigest(line[begins[i] : begins[i + size] - 1], 42) for i in range(at, last)]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """SimHash of a text's word shingles as a bigint; 0 for null texts and texts without words.

    Only A-Z are lower-cased; words end at ASCII white space. A text with fewer
    words than a shingle hashes as one shingle.
    """

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t.as_py() or "", shingle) for t in texts], pa.int64())

    return of(text)


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give all members that the pairs ``a``, ``b`` connect the smallest label among them."""
    while len(a):
        x, y = label[a], label[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label[:] = label[label]


def _stars(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints linked within the radius, directly or over others, each with one centre of its group."""
    prints = prints[np.argsort(np.bitwise_count(prints), kind="stable")]
    counts, label = np.bitwise_count(prints).astype(int), np.arange(len(prints))
    for i in range(0, len(prints), TILE):
        most = counts[i : i + TILE][-1] + radius
        for j in range(i, len(prints), TILE):
            if counts[j] > most:  # all later tiles differ even more
                break
            a, b = np.nonzero(np.bitwise_count(prints[i : i + TILE, None] ^ prints[None, j : j + TILE]) <= radius)
            _join(label, a + i, b + j)
    linked = np.flatnonzero(label != np.arange(len(prints)))
    return prints[linked], prints[label[linked]]


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links within each group; rows arrive sorted by group, and a group may span batches."""
    waiting: list[pa.RecordBatch] = []

    def found(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        columns = [np.concatenate([r.column(k).to_numpy() for r in rows]) for k in range(4)]
        edge = np.flatnonzero(np.any([np.diff(c) != 0 for c in columns[:3]], axis=0)) + 1
        begins, ends = np.r_[0, edge], np.r_[edge, len(columns[0])]
        many = ends - begins > 1
        stars = [_stars(columns[3][a:b].view(np.uint64), radius) for a, b in zip(begins[many], ends[many])]
        a, b = (np.concatenate([np.empty(0, np.uint64), *side]).view(np.int64) for side in ([s[k] for s in stars] for k in (0, 1)))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = [batch.column(k).to_numpy() for k in range(3)]
        last = int(np.flatnonzero(np.any([k != k[-1] for k in keys], axis=0))[-1:].sum() + 1)
        if last == 1 and all(k[0] == k[-1] for k in keys):
            if waiting and any(waiting[-1].column(k)[-1].as_py() != keys[k][0] for k in range(3)):
                yield found(waiting)
                waiting = []
            waiting.append(batch)
            continue
        yield found([*waiting, batch.slice(0, last)])
        waiting = [batch.slice(last)]
    if waiting:
        yield found(waiting)


def links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints ``print`` within the radius.

    A spanning set is returned, not every pair. A radius of up to 2 is exact:
    then two fingerprints share at least two of their four blocks. A group of
    more than ``GROUP`` fingerprints that share the same two blocks is dealt
    out over several tasks as pairs of parts.
    """
    if radius > 2:
        raise ValueError("two of four blocks are sure to agree only for a radius of up to 2")
    block = [F.shiftrightunsigned("print", 16 * k).bitwiseAND(0xFFFF) for k in range(4)]
    keys = [
        F.struct(F.lit(n).alias("pair"), (block[i] * 65_536 + block[j]).alias("bits"))
        for n, (i, j) in enumerate((i, j) for i in range(4) for j in range(i + 1, 4))
    ]
    rows = prints.select("print", F.explode(F.array(*keys)).alias("k")).select("k.pair", "k.bits", "print")
    large = (
        rows.groupBy("pair", "bits").count().filter(F.col("count") > GROUP)
        .select("pair", "bits", F.ceil(F.col("count") / GROUP).cast("int").alias("parts"))
    )
    parts = F.coalesce("parts", F.lit(1))
    part = F.pmod(F.xxhash64("print"), parts).cast("int")
    meetings = F.transform(
        F.sequence(F.lit(0), parts - 1), lambda other: F.struct(F.least(part, other).alias("low"), F.greatest(part, other).alias("high"))
    )
    dealt = rows.join(large, ["pair", "bits"], "left").select(
        "pair", "bits", F.explode(meetings).alias("m"), "print"
    ).select("pair", "bits", (F.col("m.low") * F.lit(1 << 31) + F.col("m.high")).alias("meeting"), "print")
    return (
        dealt.repartition("pair", "bits", "meeting")
        .sortWithinPartitions("pair", "bits", "meeting")
        .mapInArrow(lambda batches: _links(batches, radius), "a long, b long")
    )


def _pointed(edges: DataFrame) -> DataFrame:
    """One contraction: every node and its larger neighbours point to the smallest node around it."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select(
        F.col("a").alias("node"), F.least("a", "least").alias("least")
    )
    large = both.filter("b > a").join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    down = large.union(least.filter("node <> least").select("node", "least")).distinct()
    least = down.groupBy("a").agg(F.min("b").alias("least")).withColumnRenamed("a", "node")
    small = down.join(least, F.col("a") == F.col("node"))
    return (
        small.filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        .union(least.select("node", "least"))
        .distinct()
    )


def groups(edges: DataFrame) -> DataFrame:
    """The smallest ``root`` that each linked ``node`` reaches; roots themselves are left out.

    Each pass shortens the paths and is written to the checkpoint folder, so a
    lost executor costs no more than the pass at hand. It ends when every node
    points straight to a root and nothing changes.
    """
    edges, before = edges.checkpoint(), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, edges = state, _pointed(edges).checkpoint()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """Fingerprint and group of every document.

    Columns: ``doc_id``, ``tag`` (tells apart rows that share an id),
    ``print`` (bigint) and ``component_id``, the smallest id that links
    reach, itself included. Null ids never name a group: it is null if
    no member has an id. Texts without words share the fingerprint zero.
    """
    prints = identified(docs).select("doc_id", "tag", fingerprint(F.col("text"), shingle).alias("print")).checkpoint()
    nodes = prints.groupBy("print").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = groups(links(nodes, radius))
    grouped = nodes.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("root", "print").alias("root")
    )
    least = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(least, "root").select(F.col("print").alias("p"), "component_id").checkpoint()
    return prints.join(named, F.col("print") == F.col("p")).select("doc_id", "tag", "print", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """Keep one document of each group, the one with the smallest id.

    Of repeated rows one stays. Rows without an id can't be told apart and all
    stay. Columns are unchanged.
    """
    kept = near_duplicates(docs, shingle, radius).filter("doc_id = component_id")
    kept = kept.groupBy("doc_id").agg(F.min("tag").alias("tag")).select(F.col("doc_id").alias("id"), F.col("tag").alias("t"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.hash("doc_id", "text").alias("t"))
    with_id = rows.filter("id is not null").join(kept, ["id", "t"], "left_semi").dropDuplicates(["id", "t"])
    return with_id.select("row.*").unionByName(rows.filter("id is null").select("row.*"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint in hexadecimal and near-duplicate group of every document."""
    found = near_duplicates(documents(spark, tables_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
