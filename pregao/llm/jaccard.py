"""Documents that share most of their word sequences, by a similarity join on sets of shingles.

1. Every text becomes its set of distinct five-word shingles (64-bit hashes).
   Texts with equal sets are one node.
2. Two similar sets share one of their first shingles in any common order. With
   frequent shingles last, few unrelated texts meet there.
3. Shingles are hashed into 64 groups, and a text's counts by group are a point.
   The sum of the smaller counts of two points bounds what their texts share.
   Points that meet are searched through R-trees of such counts, built for each
   shingle; whole boxes are skipped by the same bound.
4. Surviving pairs are verified on the whole sets.

Copies of one text by the thousand would make all pairs meet. So every node is
first compared with the first and last node of each shared shingle only, and
shingles whose nodes are all linked by then need no search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pregao.llm.corpus import bitmap, documents, identified, same_document, slices, text_bytes
from pregao.llm.simhash import groups

WORDS, PERCENT = 5, 80
#: Dimensions of the points; entries of the table of frequencies; points in a box; points in one search.
GROUPS, BUCKETS, BOX, PART = 64, 1 << 18, 16, 16_384
#: Dimensions of stored points: at least so many, and so many shingles for each at most.
FINE, SHARE = 256, 8
#: Bits by which most documents are passed over when sets are fetched.
MARKS = 1 << 24


#: A random number for every byte, the same for A-Z as for a-z; whether it is white space; multiplier and its inverse.
LETTERS = np.random.default_rng(5).integers(1, 1 << 64, 256, np.uint64)
LETTERS[65:91] = LETTERS[97:123]
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
STEP = 0x9E3779B97F4A7C15
BACK = pow(STEP, -1, 1 << 64)


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and where the words of each text begin and end."""
    raw, edges = text_bytes(texts)
    space = SPACE[raw]
    begin = ~space
    begin[1:] &= space[:-1]
    inner = edges[:-1][edges[:-1] < edges[1:]]
    begin[inner] = ~space[inner]
    end = np.append(space[1:] | begin[1:], True)[: len(raw)] & ~space
    begin, end = np.flatnonzero(begin), np.flatnonzero(end) + 1
    powers = lambda base: np.cumprod(np.full(len(raw), base, np.uint64))
    total = np.append(np.uint64(0), np.cumsum(LETTERS[raw] * powers(STEP)))
    return (total[end] - total[begin]) * powers(BACK)[begin], np.searchsorted(begin, edges)


def _mixed(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for every ``size`` words in a row."""
    found = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        found = (found ^ (found >> np.uint64(32))) * np.uint64(STEP) + words[k : len(words) - size + 1 + k]
    found = (found ^ (found >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return found ^ (found >> np.uint64(32))


def shingles(texts: pa.Array, size: int = WORDS) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles.

    A-Z are lower-cased. With fewer words than a shingle has, the whole
    sequence is the only one; texts without words have none.
    """
    words, edges = _word_hashes(texts)
    mixed, found = _mixed(words, size) if len(words) >= size else words[:0], []
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        if b - a >= size:
            own = np.sort(mixed[a : b - size + 1])
            found.append(own[np.append(True, own[1:] != own[:-1])])
        else:
            found.append(_mixed(words[a:b], b - a) if b > a else words[:0])
    return found


def _frequencies(texts: DataFrame, size: int) -> np.ndarray:
    """How often shingles fall into each bucket: one table of fixed size, whatever the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in slices(batches, "text"):
            found = np.concatenate(shingles(batch.column(0), size))
            total += np.bincount((found % BUCKETS).view(np.int64), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    rows, table = found.toArrow(), np.zeros(BUCKETS, np.int64)
    table[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return table


def _point(found: np.ndarray) -> bytes:
    """Counts of a set's shingles by group, in more groups for larger sets."""
    groups, counts = FINE << max(0, (len(found) // (SHARE * FINE)).bit_length()), np.array([256])
    while counts.max() > 255:
        counts = np.bincount(((found >> np.uint64(40)) % groups).view(np.int64), minlength=groups)
        groups *= 2
    return counts.astype(np.uint8).tobytes()


def _folded(point: bytes, groups: int = GROUPS) -> np.ndarray:
    """The same counts in fewer groups."""
    return np.frombuffer(point, np.uint8).reshape(-1, groups).sum(0, dtype=np.uint32)


def _described(texts: DataFrame, frequencies: np.ndarray, size: int, percent: int) -> DataFrame:
    """``n`` shingles, ``node`` (hash of the set), first shingles ``keys`` and ``point`` of each document."""
    # Steps of two keep the order the same for shingles that are about equally frequent.
    level = np.log2(np.maximum(frequencies / max(frequencies.mean(), 1), 1)).astype(np.int8)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingles(batch.column("text"), size)
            first = [np.argsort(level[s % BUCKETS], kind="stable")[: len(s) + 1 - -(-len(s) * percent // 100)] if len(s) else slice(0) for s in sets]
            columns = [
                batch.column("doc_id"), batch.column("tag"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh64_intdigest(s.tobytes()) - (1 << 63) for s in sets], pa.int64()),
                pa.array([s[k].view(np.int64) for s, k in zip(sets, first)], pa.list_(pa.int64())), pa.array(map(_point, sets), pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "tag", "n", "node", "keys", "point"])

    return texts.mapInArrow(describe, "doc_id long, tag int, n long, node long, keys array<long>, point binary")


def _may_link(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether the smaller counts add up to the overlap that two sets of these sizes need."""
    return (100 + percent) * np.minimum(a, b).sum(-1, dtype=np.int64) >= percent * (size_a + size_b)


def _points_may_link(a: bytes, b: bytes, percent: int) -> bool:
    """The same for two stored points, in as many groups as both have."""
    groups = min(len(a), len(b))
    a, b = _folded(a, groups), _folded(b, groups)
    return bool(_may_link(a, b, a.sum(), b.sum(), percent))


def _narrowed(points: list[bytes], a: np.ndarray, b: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Those pairs whose stored points may be similar, in as many groups as both have."""
    width, keep = np.array([len(p) for p in points], int), np.zeros(len(a), bool)
    shared = np.minimum(width[a], width[b])
    for groups in np.unique(shared):
        table = np.zeros((len(points), groups), np.uint32)
        for i in np.flatnonzero(width >= groups):
            table[i] = _folded(points[i], groups)
        total, at = table.sum(1, dtype=np.int64), np.flatnonzero(shared == groups)
        for some in np.array_split(at, len(at) * groups // 1_000_000 + 1):
            i, j = a[some], b[some]
            keep[some] = _may_link(table[i], table[j], total[i], total[j], percent)
    return a[keep], b[keep]


def search(points: np.ndarray, linked: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of points that may be similar and don't share a value of ``linked``, found through an R-tree.

    The tree is packed: points are ordered by size, and each box holds the
    largest counts and the smallest size of ``BOX`` points or boxes below it.
    """
    order = np.argsort(points.sum(1, dtype=np.int64), kind="stable")
    points, linked = points[order], linked[order]
    tops, least = [points], [points.sum(1, dtype=np.int64)]
    while len(tops[-1]) > BOX:
        edges = np.arange(0, len(tops[-1]), BOX)
        tops.append(np.maximum.reduceat(tops[-1], edges))
        least.append(np.minimum.reduceat(least[-1], edges))
    pairs = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for begin in range(0, len(points), 256):
        block = np.arange(begin, min(begin + 256, len(points)))
        query, box = (x.ravel() for x in np.meshgrid(block, np.arange(len(tops[-1])), indexing="ij"))
        for level in range(len(tops) - 1, -1, -1):
            survive = [np.empty(0, np.int64)]
            for at in range(0, len(query), 65_536):
                q, b = query[at : at + 65_536], box[at : at + 65_536]
                survive.append(at + np.flatnonzero(_may_link(points[q], tops[level][b], least[0][q], least[level][b], percent)))
            query, box = query[np.concatenate(survive)], box[np.concatenate(survive)]
            if level:
                width = np.minimum(BOX, len(tops[level - 1]) - box * BOX)
                query, box = np.repeat(query, width), np.repeat(box * BOX - np.cumsum(width) + width, width) + np.arange(width.sum())
                behind = box * BOX ** (level - 1) + BOX ** (level - 1) > query  # each pair once
                query, box = query[behind], box[behind]
        new = (box > query) & (linked[query] != linked[box])
        pairs.append((order[query[new]], order[box[new]]))
    return np.concatenate([p[0] for p in pairs]), np.concatenate([p[1] for p in pairs])


def _possible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Those pairs ``a``, ``b`` whose counts allow the overlap that they need."""

    @F.arrow_udf("boolean")
    def may_link(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([_points_may_link(x.as_py(), y.as_py(), percent) for x, y in zip(a, b)], pa.bool_())

    side = lambda name: nodes.select(F.col("node").alias(name), F.col("point").alias(f"{name}_point"))
    return pairs.join(side("a"), "a").join(side("b"), "b").filter(may_link("a_point", "b_point")).select("a", "b")


def _similar(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those pairs ``a``, ``b`` whose whole sets are similar. Only texts of these nodes are made sets again."""
    pairs = pairs.checkpoint()
    wanted = nodes.join(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node").select("node", "doc_id", "tag").checkpoint()
    marks = bitmap(wanted.select(F.xxhash64("doc_id", "tag").alias("hash")), MARKS)

    def wanted_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(marks, np.uint8)
        for batch in slices(batches, "text"):
            place = batch.column("hash").to_numpy() & (MARKS - 1)
            some = batch.filter(pa.array((bits[place >> 3] >> (place & 7) & 1).astype(bool)))
            made = pa.array([s.tobytes() for s in shingles(some.column("text"), size)], pa.binary())
            yield pa.RecordBatch.from_arrays([some.column("doc_id"), some.column("tag"), made], ["doc_id", "tag", "set"])

    made = texts.select("doc_id", "tag", "text", F.xxhash64("doc_id", "tag").alias("hash")).mapInArrow(wanted_sets, "doc_id long, tag int, set binary")
    sets = made.join(wanted, same_document(made, wanted)).select("node", "set").dropDuplicates(["node"]).checkpoint()

    @F.arrow_udf("boolean")
    def link(a: pa.Array, b: pa.Array) -> pa.Array:
        def enough(x: np.ndarray, y: np.ndarray) -> bool:
            shared = len(np.intersect1d(x, y, assume_unique=True))
            return 100 * shared >= percent * (len(x) + len(y) - shared)

        return pa.array([enough(np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)) for x, y in zip(a, b)], pa.bool_())

    side = lambda name: sets.select(F.col("node").alias(name), F.col("set").alias(f"{name}_set"))
    return pairs.join(side("a"), "a").join(side("b"), "b").filter(link("a_set", "b_set")).select("a", "b")


def _searched(members: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs that may be similar among all nodes that share a key and aren't linked yet.

    The shingles of a common passage have the same nodes: one of them is enough.
    Many nodes on one key are dealt out over several tasks as pairs of parts.
    """
    same_nodes = F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("nodes")
    unsettled = (
        members.groupBy("key").agg(F.min("linked").alias("low"), F.max("linked").alias("high"), F.count("*").alias("n"), same_nodes)
        .filter("low <> high").groupBy("n", "nodes").agg(F.min("key").alias("key"))
        .select("key", F.ceil(F.col("n") / PART).cast("int").alias("parts"))
    )
    part = F.pmod(F.xxhash64("node"), "parts").cast("int")
    meetings = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(F.least(part, other), F.greatest(part, other)))
    rows = members.join(unsettled, "key").select("key", F.explode(meetings).alias("meeting"), "node", "linked")

    def pairs(table: pa.Table) -> pa.Table:
        node, points = table["node"].to_numpy(), table["point"].to_pylist()
        found = search(np.array([_folded(p) for p in points]), table["linked"].to_numpy(), percent)
        a, b = _narrowed(points, *found, percent)
        return pa.table({"a": np.minimum(node[a], node[b]), "b": np.maximum(node[a], node[b])})

    found = rows.join(nodes.select("node", "point"), "node").groupBy("key", "meeting").applyInArrow(pairs, "a long, b long")
    return found.distinct()


def similar_documents(docs: DataFrame, size: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Size of each document's set of shingles and its group of similar documents.

    Two documents are linked when their sets share ``percent`` of their union
    or more. Columns: ``doc_id``, ``tag`` (tells apart rows that share an id),
    ``n_shingles`` and ``component_id``, the smallest id that links reach.
    Texts without words are linked with nothing. Null ids never name a group:
    it is null if no member has an id.
    """
    texts = identified(docs)
    described = _described(texts, _frequencies(texts, size), size, percent).checkpoint()
    nodes = described.filter("n > 0").dropDuplicates(["node"]).checkpoint()

    on_key = Window.partitionBy("key")
    members = (
        nodes.select("node", F.explode("keys").alias("key"))
        .select("key", "node", F.min("node").over(on_key).alias("first"), F.max("node").over(on_key).alias("last"), F.count("*").over(on_key).alias("n"))
        .filter("n > 1").checkpoint()
    )

    ends = members.select("node", F.explode(F.array("first", "last")).alias("end")).filter("node <> end")
    ends = ends.select(F.least("node", "end").alias("a"), F.greatest("node", "end").alias("b")).distinct()
    near = _similar(_possible(ends, nodes, percent), nodes, texts, size, percent).checkpoint()
    roots = groups(near)
    # Up to three nodes on a key have all met.
    linked = members.filter("n > 3").select("key", "node").join(roots, "node", "left").select("key", "node", F.coalesce("root", "node").alias("linked"))
    rest = _similar(_searched(linked, nodes, percent), nodes, texts, size, percent)
    roots = groups(near.union(rest))

    named = nodes.select(F.col("node").alias("n")).join(roots, F.col("n") == F.col("node"), "left").select("n", F.coalesce("root", "n").alias("root"))
    placed = described.select("doc_id", "tag", F.col("n").alias("n_shingles"), "node").join(named, F.col("node") == F.col("n"), "left")
    least = placed.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("component"))
    return placed.join(least, "root", "left").select(
        "doc_id", "tag", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id")
    )


def document_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set size and group of similar texts of every document."""
    return similar_documents(documents(spark, tables_dir)).select("doc_id", "n_shingles", "component_id")
