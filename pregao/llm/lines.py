"""Remove lines that an earlier line already says, up to one changed word in five.

Lines of five to nine words may differ by one word edit. Their deletion
neighbourhoods are joined: two such lines share a variant without one word.
In longer lines each edit touches at most three runs of three words, so among
the rarest runs of two near lines at least one is shared. Lines that share such
a run are compared by word edit distance, and the earliest line stays. Order is
by ``doc_id``, then position.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from pregao.llm.corpus import bitmap, documents, identified, same_document, slices, text_bytes
from pregao.session import settled, short_lived_shuffles

#: Words for each edit that near lines may be apart; lines of fewer words must be equal.
SHARE = 5
#: Words of a line that is compared by its runs, and words in a run.
LONG, RUN = 10, 3
#: Bits of the filter for keys that several lines share; fuller filters spare less and lose nothing.
FILTER = 1 << 26
#: Runs that are counted together, occurrences that make a run frequent, lines in a part of a tile, and groups of words.
RANGE, OFTEN, TILE, GROUPS = 2_000_000, 16, 1024, 64
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _hash(words: list[str] | list[bytes]) -> int:
    return xxhash.xxh3_64_intdigest(b" ".join(words)) - (1 << 63)


def _half_keys(words: list[bytes]) -> list[int]:
    """Keys of which two lines one word edit apart share at least one.

    One edit leaves the first or the last half of the shorter line untouched.
    A line is read both as the shorter one and as one that has a word more.
    """
    keys = []
    for size in (len(words), len(words) - 1):
        half = size // 2
        keys += [_hash([b"first %d" % size, *words[:half]]), _hash([b"last %d" % size, *words[len(words) - size + half :]])]
    return keys


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each line that has a word, with the text of those that are compared by variants."""
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.string()]
    for batch, _, owners, hashes in _words(batches):
        rows, marks = [], _marks(owners, hashes)[np.diff(owners, prepend=-1) > 0]
        for doc_id, tag, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "tag", "text"))):
            for number, line in enumerate(text.encode().split(b"\n")):
                if words := line.split():
                    short = SHARE <= len(words) <= LONG
                    rows.append((doc_id, tag, number, _hash(words), len(words), _half_keys(words) if short else [], line.decode() if short else None))
        columns = list(zip(*rows)) or [[]] * 7
        names = ["doc_id", "tag", "line", "hash", "size", "halves", "text", "mark"]
        yield pa.RecordBatch.from_arrays([*(pa.array(c, k) for c, k in zip(columns, kinds)), pa.array(marks)], names)


def _variants(batches: Iterator[pa.RecordBatch], shared: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Keys of each line's deletion neighbourhood.

    Variants of equal length are keyed by the place of the missing word: lines
    that share one differ in that word only. The line itself and its variants
    are keyed by content, to meet lines one word longer or shorter. With
    ``shared``, a bitmap, keys outside it are left out.
    """
    for batch in batches:
        found = []
        for text in batch.column("text"):
            words = text.as_py().encode().split()
            hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)
            with np.errstate(over="ignore"):
                powers = np.full(len(words), _STEP).cumprod(dtype=np.uint64)
                sums = np.r_[np.uint64(0), (hashes * powers).cumsum(dtype=np.uint64)]
                whole = sums[-1:] + np.uint64(len(words))
                without = sums[:-1] + (sums[-1] - sums[1:]) * _BACK + np.uint64(len(words) - 1)
                placed = (without ^ (without >> np.uint64(29))) * _STEP + np.arange(1, len(words) + 1, dtype=np.uint64)
            found.append((whole.view(np.int64), without.view(np.int64), placed.view(np.int64)))
        if shared is not None:
            here = lambda k: k[(shared[(k & FILTER - 1) >> 3] >> (k & 7).astype(np.uint8)) & 1 == 1]
            found = [tuple(map(here, f)) for f in found]
        lists = [pa.array([f[k].tolist() for f in found], pa.list_(pa.int64())) for k in range(3)]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "tag", "line")), *lists], ["doc_id", "tag", "line", "whole", "without", "placed"])


def distance(a: list[str], b: list[str]) -> int:
    """Fewest inserted, deleted or replaced words between two lines.

    A column of the distance table is kept as bits that tell where it rises and falls.
    """
    places = {}
    for k, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << k
    full, last = (1 << len(a)) - 1, 1 << len(a) >> 1
    rises, falls, total = full, 0, len(a)
    for word in b:
        same = places.get(word, 0)
        level = ((((same & rises) + rises) ^ rises) | same | falls) & full
        more, less = falls | full & ~(level | rises), level & rises
        total += bool(more & last) - bool(less & last)
        more, less = (more << 1 | 1) & full, less << 1 & full
        rises, falls = less | full & ~(level | more), level & more
    return total if a else len(b)


def near(a: str, b: str) -> bool:
    """Whether two lines differ by at most one word edit for every ``SHARE`` words of the shorter one."""
    a, b = sorted((a.encode().split(), b.encode().split()), key=len)
    most = len(a) // SHARE
    return len(b) - len(a) <= most and distance(a, b) <= most


@F.arrow_udf(BooleanType())
def _verified(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([near(x, y) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.bool_())


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of the texts with the places where their lines begin, and the line and hash of each word."""
    powers = backs = np.ones(0, np.uint64)
    for batch in slices(batches, "text", 1 << 19):
        raw, offsets = text_bytes(batch.column("text"))
        if not len(raw):
            continue
        if len(powers) < len(raw):
            powers, backs = (np.full(len(raw), x, np.uint64).cumprod(dtype=np.uint64) for x in (_STEP, _BACK))
        opens = np.r_[True, raw[:-1] == 10, True]
        opens[offsets] = True
        filled = np.r_[False, (raw != 32) & (raw - np.uint8(9) > 4), False]
        begin = np.flatnonzero(filled[1:-1] & (opens[:-1] | ~filled[:-2]))
        end = np.flatnonzero(filled[1:-1] & (opens[1:] | ~filled[2:])) + 1
        sums = np.r_[np.uint64(0), (raw * powers[: len(raw)]).cumsum(dtype=np.uint64)]
        hashes = _mixed((sums[end] - sums[begin]) * backs[begin] + (end - begin).astype(np.uint64))
        lines = np.flatnonzero(opens)
        yield batch, lines, np.searchsorted(lines, begin, "right") - 1, hashes


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _STEP
    return hashes ^ (hashes >> np.uint64(29))


def _marks(line: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each word a number below ``FILTER`` that follows from all words of its line, the same for equal lines."""
    begins = np.flatnonzero(np.diff(line, prepend=-1))
    if not len(begins):
        return np.empty(0, np.int64)
    sizes = np.diff(begins, append=len(line))
    place = (np.arange(len(line)) - np.repeat(begins, sizes)).astype(np.uint64)
    sums = np.add.reduceat(_mixed(hashes + place * _STEP), begins)
    return np.repeat((_mixed(sums) >> np.uint64(65 - FILTER.bit_length())).astype(np.int64), sizes)


def _has(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bits[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1


def _once(docs: DataFrame, first: DataFrame) -> Callable[[Callable, str], DataFrame]:
    """A way to map a function over the words of all long lines that takes each distinct line once.

    Lines without an equal one are read where they stand. Of the others, found
    by a bitmap of their marks, one copy each is stored.
    """
    several = first.filter((F.col("size") >= LONG) & (F.col("n") > 1)).select(F.col("mark").alias("hash"))
    copied = np.frombuffer(bitmap(several, FILTER), np.uint8)

    def copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, lines, line, hashes in _words(batches):
            raw = text_bytes(batch.column("text"))[0]
            wanted = np.unique(line[_has(copied, _marks(line, hashes))])
            texts = [raw[lines[k] : lines[k + 1]].tobytes().strip() for k in wanted[np.bincount(line, minlength=len(lines))[wanted] >= LONG]]
            found = {_hash(text.split()): text.decode() for text in texts}
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.string())], ["hash", "text"])

    def alone(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch, lines, line, hashes in _words(batches):
            stay = ~_has(copied, _marks(line, hashes))
            yield batch, lines, line[stay], hashes[stay]

    stored = settled(docs.mapInArrow(copies, "hash long, text string").groupBy("hash").agg(F.min("text").alias("text")), "copied-lines")

    def over(function: Callable, schema: str) -> DataFrame:
        return docs.mapInArrow(lambda b: function(alone(b)), schema).unionByName(stored.mapInArrow(lambda b: function(_words(b)), schema))

    return over


def _runs(line: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Line and hash of each run of ``RUN`` words in the long lines."""
    count = max(len(hashes) - RUN + 1, 0)
    mixed = hashes[:count]
    for k in range(1, RUN):
        mixed = _mixed(mixed + hashes[k : count + k])
    inside = (line[:count] == line[RUN - 1 :]) & (sizes[line[:count]] >= LONG)
    return line[:count][inside], mixed[inside]


def _repeated_runs(over: Callable, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps of the runs that distinct lines have at least twice, and of those that they have ``OFTEN`` times.

    Tasks send their runs as sorted numbers, of which only the differences are
    stored. The numbers are split into ranges of about ``RANGE`` each.
    """
    bits = min(max(n_words // RANGE, 1).bit_length(), 20)
    width = FILTER.bit_length() - 1 - bits

    def send(words: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        def packed(held: list[np.ndarray]) -> pa.RecordBatch:
            runs = np.sort(np.concatenate(held))
            ends = np.searchsorted(runs >> np.uint64(64 - bits), np.arange(1 << bits, dtype=np.uint64), "right")
            rows = []
            for part, some in enumerate(np.split((runs >> np.uint64(32 - bits)).astype(np.uint32), ends[:-1])):
                if len(some):  # equal bytes of all steps side by side compress well
                    rows.append((part, np.diff(some, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()))
            parts, steps = zip(*rows)
            return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(steps, pa.binary())], ["part", "steps"])

        held, size = [], 0
        for _, lines, line, hashes in words:
            held.append(_runs(line, hashes, np.bincount(line, minlength=len(lines)))[1])
            size += len(held[-1])
            if size > 2 * RANGE:
                yield packed(held)
                held, size = [], 0
        if size:
            yield packed(held)

    def count(table: pa.Table) -> pa.Table:
        steps = [np.frombuffer(x, np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel() for x in table["steps"].to_pylist()]
        runs, found = np.sort(np.concatenate([x.cumsum(dtype=np.uint32) for x in steps])), []
        for least in (2, OFTEN):
            flags = np.zeros(1 << width, bool)
            flags[runs[least - 1 :][runs[least - 1 :] == runs[: max(len(runs) - least + 1, 0)]] >> np.uint32(32 - width)] = True
            found.append([np.packbits(flags, bitorder="little").tobytes()])
        return pa.table({"part": table["part"][:1], "twice": pa.array(found[0], pa.binary()), "often": pa.array(found[1], pa.binary())})

    sent = over(send, "part int, steps binary")
    parts = {r["part"]: r for r in sent.groupBy("part").applyInArrow(count, "part int, twice binary, often binary").collect()}
    none = {"twice": bytes(1 << width >> 3), "often": bytes(1 << width >> 3)}
    return tuple(np.frombuffer(b"".join(bytes(parts.get(k, none)[c]) for k in range(1 << bits)), np.uint8) for c in ("twice", "often"))


def _likely_lines(over: Callable, order: DataFrame, n_words: int) -> DataFrame:
    """Long lines that may have a near line: ``rank``, ``size``, ``counts``, ``keys`` and ``text``.

    ``e`` edits touch ``RUN * e`` runs at most, so of the ``RUN * e + 1`` first runs of
    either line, in an order common to all, one is untouched. Runs that occur once come
    first in that order and frequent ones last; only the others of these runs are ``keys``.
    ``counts`` has the number of words in each of ``GROUPS`` groups. ``order`` has the ``rank`` of each ``hash``.
    """
    twice, often = _repeated_runs(over, n_words)

    def pick(words: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        has = lambda bits, runs: _has(bits, (runs >> np.uint64(65 - FILTER.bit_length())).astype(np.int64))
        for batch, lines, line, hashes in words:
            raw = text_bytes(batch.column("text"))[0]
            sizes = np.bincount(line, minlength=len(lines))
            at, runs = _runs(line, hashes, sizes)
            hit = has(twice, runs)
            wanted = RUN * (sizes // SHARE) + 1 - np.bincount(at[~hit], minlength=len(lines))
            at, runs, rows = at[hit], runs[hit], []
            for k in np.flatnonzero((wanted > 0) & (np.bincount(at, minlength=len(lines)) > 0)):
                text = raw[lines[k] : lines[k + 1]].tobytes()
                own = np.unique(runs[np.searchsorted(at, k) : np.searchsorted(at, k, "right")])
                own = own[np.argsort(has(often, own), kind="stable")][: wanted[k]]
                own_words = hashes[np.searchsorted(line, k) : np.searchsorted(line, k, "right")]
                counts = np.minimum(np.bincount((own_words % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS), 255)
                rows.append((_hash(text.split()), int(sizes[k]), counts.astype(np.uint8).tobytes(), own.view(np.int64), text.rstrip(b"\n").decode()))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int64()), pa.string()]
            names = ["hash", "size", "counts", "keys", "text"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    found = over(pick, "hash long, size int, counts binary, keys array<long>, text string")
    return found.join(order, "hash").drop("hash")


def _close_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of an open line and an earlier one of its tile, if their word counts allow them to be near."""
    for batch in batches:
        found = [np.empty((2, 0), np.int64)]
        for tile in batch.column("tile"):
            rows = tile.values
            columns = [rows.field(c).to_numpy(zero_copy_only=False) for c in ("rank", "size", "open")]
            order = np.argsort(columns[0], kind="stable")
            ranks, sizes, still = (c[order] for c in columns)
            counts = np.frombuffer(b"".join(rows.field("counts").to_pylist()), np.uint8).reshape(-1, GROUPS)[order].astype(np.int16)
            until = np.searchsorted(ranks, ranks)
            for k in np.flatnonzero(still):
                most = np.minimum(sizes[: until[k]], sizes[k]) // SHARE
                alike = np.flatnonzero(abs(sizes[: until[k]] - sizes[k]) <= most)
                apart = counts[alike] - counts[k]
                less = np.minimum(apart, 0).sum(1)
                alike = alike[np.maximum(apart.sum(1) - less, -less) <= most[alike]]
                found.append(np.stack([np.full(len(alike), ranks[k]), ranks[alike]]))
        pairs = np.unique(np.concatenate(found, axis=1), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["rank", "other"])


def _near_long_lines(docs: DataFrame, first: DataFrame) -> DataFrame:
    """Long lines that are near an earlier one, as ``doc_id``, ``tag`` and ``line``."""
    n_words = first.agg(F.sum("size")).first()[0] or 0
    # one number stands for a line and its place among all: far less to move than hashes and places
    own = F.struct("doc_id", "tag", "line").alias("own")
    order = first.filter(F.col("size") >= LONG).select("hash", own).orderBy("own")
    order = settled(order.select("hash", "own", F.monotonically_increasing_id().alias("rank")), "line-order")
    lines = settled(_likely_lines(_once(docs, first), order.select("hash", "rank"), n_words), "likely-lines")

    def verified(pairs: DataFrame) -> DataFrame:
        """Lines near the other one of a pair. Texts of one side are fetched and stored before those of the other."""
        a = settled(pairs.join(lines.select("rank", F.col("text").alias("a")), "rank"), "line-pairs")
        b = lines.select(F.col("rank").alias("other"), F.col("text").alias("b"))
        return settled(a.join(b, "other").filter(_verified("a", "b")).select("rank").distinct(), "near-lines")

    length = F.floor(F.log(1 + 1 / SHARE, "size")).cast("int").alias("length")
    runs = lines.select("rank", length, F.explode("keys").alias("key"))
    leaders = settled(runs.groupBy("key", "length").agg(F.min("rank").alias("other"), F.count("*").alias("n")), "run-leaders")
    # lengths grow by a fifth each, so near lines have the same or the next one, and a run has few of them
    keys = leaders.groupBy("key").agg(F.collect_list(F.struct("length", "other")).alias("firsts"), F.sum("n").alias("n")).filter("n > 1")
    # most copies are near the first line of like length with most of their runs; only the others are compared with all
    leaders = leaders.filter("n > 1").select("key", "length", "other")
    votes = runs.join(leaders, ["key", "length"]).filter("other < rank").groupBy("rank", "other").agg(F.count("*").alias("votes"))
    gone = verified(settled(votes.groupBy("rank").agg(F.max_by("other", "votes").alias("other")), "line-votes"))
    # a line is open under a run if an earlier one of about its length has the run as well
    earlier = F.exists("firsts", lambda x: (F.abs(x["length"] - F.col("length")) <= 1) & (x["other"] < F.col("rank")))
    later = runs.join(keys, "key").filter(earlier).join(gone, "rank", "left_anti").select("rank", "key", "length", "n", F.lit(True).alias("open"))
    later = settled(later, "open-lines")
    around = F.explode(F.sequence(F.col("length") - 1, F.col("length") + 1)).alias("length")
    wanted = later.select("key", "length", "n").distinct().select("key", "n", around).distinct()
    members = runs.join(wanted, ["key", "length"]).join(later.select("key", "rank", "open"), ["key", "rank"], "left")
    members = members.select("key", "n", "rank", F.coalesce("open", F.lit(False)).alias("open"))
    members = members.join(lines.select("rank", "size", "counts"), "rank")
    # the lines of a frequent run are dealt out in parts, and each pair of parts is a tile of its own
    parts = F.ceil(F.col("n") / TILE).cast("int")
    member = F.struct("rank", "size", "open", "counts").alias("member")
    dealt = members.select("key", member, F.pmod(F.xxhash64("rank"), parts).cast("int").alias("part"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("k"))
    tiles = dealt.groupBy("key", F.least("part", "k").alias("x"), F.greatest("part", "k").alias("y")).agg(F.collect_list("member").alias("tile"))
    pairs = settled(tiles.select("tile").mapInArrow(_close_counts, "rank long, other long").distinct(), "close-lines")
    return order.join(gone.unionByName(verified(pairs)), "rank", "left_semi").select("own.*")


def first_lines(docs: DataFrame) -> DataFrame:
    """The lines that stay, as ``doc_id``, ``tag`` and ``line`` (from 0), of those that have a word.

    A line goes if an earlier one is equal but for white space, or differs by at
    most one word edit for every ``SHARE`` words of the shorter line. An earlier
    line counts even if it goes itself.
    """
    with short_lived_shuffles(docs.sparkSession):
        return _first_lines(identified(docs))


def _first_lines(docs: DataFrame) -> DataFrame:
    place = F.struct("doc_id", "tag", "line", "size", "halves", "text", "mark")
    lines = docs.mapInArrow(_describe, "doc_id long, tag int, line int, hash long, size int, halves array<long>, text string, mark long")
    first = settled(lines.groupBy("hash").agg(F.min(place).alias("at"), F.count("*").alias("n")).select("hash", "at.*", "n"), "first-lines")
    # lines none of whose halves occurs elsewhere have no near line, and need no variants
    halves = first.select("hash", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n"), F.min("hash").alias("hash"))
    alone = shared.filter("n = 1").groupBy("hash").agg(F.count("*").alias("n")).filter("n = 4")
    near = first.filter(F.size("halves") > 0).join(alone, "hash", "left_anti")
    texts = settled(near.select("doc_id", "tag", "line", "text"), "short-lines")
    own = F.struct("doc_id", "tag", "line").alias("own")
    keyed = lambda column, role: F.transform(column, lambda k: F.struct(F.lit(role).alias("role"), k.alias("key")))

    def variants(shared: np.ndarray | None = None) -> DataFrame:
        schema = "doc_id long, tag int, line int, whole array<long>, without array<long>, placed array<long>"
        made = texts.mapInArrow(lambda batches: _variants(batches, shared), schema)
        keys = F.explode(F.concat(keyed("whole", 0), keyed("without", 1), keyed("placed", 2)))
        return made.select(own, keys.alias("v")).select("own", "v.*")

    # most keys occur once; a bitmap of the others spares their lines the join
    often = variants().groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select(F.col("key").alias("hash"))
    variants = variants(np.frombuffer(bitmap(often, FILTER), np.uint8))
    # role 0 meets role 1, role 2 meets its like
    earliest = variants.groupBy("key", "role").agg(F.min("own").alias("other")).withColumn("role", F.expr("CASE role WHEN 0 THEN 1 WHEN 1 THEN 0 ELSE 2 END"))
    pairs = variants.join(earliest, ["key", "role"]).filter("other < own").select("own", "other").distinct()
    a = texts.select(own, F.col("text").alias("a"))
    b = texts.select(F.struct("doc_id", "tag", "line").alias("other"), F.col("text").alias("b"))
    gone = pairs.join(a, "own").join(b, "other").filter(_verified("a", "b")).select("own.*")
    gone = settled(gone.distinct(), "near-short-lines").unionByName(_near_long_lines(docs, first))
    same = same_document(first, gone) & (first["line"] == gone["line"])
    return first.join(gone, same, "left_anti").select("doc_id", "tag", "line")


def kept_lines(docs: DataFrame) -> DataFrame:
    """Per document with a line that stays, the numbers of those lines in ``kept``."""
    return first_lines(docs).groupBy("doc_id", "tag").agg(F.sort_array(F.collect_list("line")).alias("kept"))


@F.arrow_udf(StringType())
def _only(texts: pa.Array, kept: pa.Array) -> pa.Array:
    found = []
    for text, numbers in zip(texts.to_pylist(), kept.to_pylist()):
        numbers = set(numbers or ())
        found.append("\n".join(x for k, x in enumerate(text.split("\n")) if k in numbers or not x.encode().split()))
    return pa.array(found, pa.string())


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Documents without repeated lines; other columns stay as they are.

    Lines without a word stay. A document that had words but keeps none of its
    lines says nothing new and goes; null and wordless texts stay.
    """
    kept = kept_lines(docs).select(F.col("doc_id").alias("id"), F.col("tag").alias("t"), "kept")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("d"), F.hash("doc_id", "text").alias("h"))
    joined = rows.join(kept, F.col("d").eqNullSafe(F.col("id")) & (F.col("h") == F.col("t")), "left")
    wordless = F.coalesce(~F.col("row.text").rlike(r"[^ \t-\r]"), F.lit(True))
    text = F.when(F.col("row.text").isNotNull(), _only(F.coalesce("row.text", F.lit("")), F.col("kept")))
    cleaned = joined.filter(wordless | F.col("kept").isNotNull()).withColumn("text", text)
    return cleaned.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of lines with words, how many go, and the numbers of those that stay."""
    docs = documents(spark, tables_dir)
    kept = kept_lines(docs)
    counts = identified(docs).select("doc_id", "tag", F.regexp_count("text", F.lit(r"[^ \t-\r][^\n]*")).alias("n_lines"))
    stay = F.coalesce(kept["kept"], F.expr("array()").cast("array<int>"))
    return counts.join(kept, same_document(counts, kept), "left").select(
        counts["doc_id"], "n_lines", (F.col("n_lines") - F.size(stay)).alias("n_removed"), stay.alias("kept_lines")
    )
