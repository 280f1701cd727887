"""Log-probability of documents under a subword lattice.

A word's probability is the sum over all ways to build it from the pieces of an
existing vocabulary, whose scores weight each way; a forward recursion adds
them up in log space. A word seen in training is one more edge of its lattice,
weighted by how often it occurred. Words are independent, so the document's
probability over all segmentations is the product over its words and its end.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.llm.byte_bpe import rank_path, read_ranks
from pregao.llm.corpus import documents, held_out, identified, slices

FOLD = 1
#: The most frequent words, sent to every task; all others are joined by key.
COMMON = 65_536
#: Words whose lattice score or count a task keeps before it starts anew.
KEPT = 300_000
#: The token that ends each document.
END = b""
#: Pieces are scored by rank, 1 / (rank + OFFSET), and share what the end of a text leaves them.
OFFSET, ENDING = 100, 0.01


def words(text: str) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case, then the end token."""
    return [*text.encode().lower().split(), END]


def key(word: bytes) -> int:
    """An even 64-bit key of a word."""
    return (xxhash.xxh3_64_intdigest(word) & ~1) - (1 << 63)


@functools.lru_cache(maxsize=2)
def pieces(path: str) -> dict[bytes, float]:
    """Probability of each piece; beginnings of pieces that are none themselves have 0."""
    ranks = read_ranks(path)
    total = sum(1 / (rank + OFFSET) for rank in ranks.values()) / (1 - ENDING)
    table = {piece[:k]: 0.0 for piece in ranks for k in range(1, len(piece))}
    return table | {piece: 1 / (rank + OFFSET) / total for piece, rank in ranks.items()}


def lattice(word: bytes, table: dict[bytes, float]) -> float:
    """log10 of the probability of a word, preceded by a blank, over all its segmentations.

    The sums are kept relative to a power of ten that moves along, so long words don't underflow.
    """
    if word == END:
        return math.log10(ENDING)
    text, power = b" " + word, 0
    ahead = [1.0] + [0.0] * len(text)
    for begin in range(len(text)):
        here = ahead[begin]
        if here < 1e-150:
            if not here:
                continue
            for k in range(begin, min(begin + 300, len(ahead))):
                ahead[k] *= 1e150
            here, power = ahead[begin], power - 150
        for end in range(begin + 1, len(ahead)):
            chance = table.get(text[begin:end])
            if chance is None:
                break
            ahead[end] += here * chance
    return math.log10(ahead[-1]) + power


def word_counts(docs: DataFrame) -> DataFrame:
    """``key`` and count ``n`` of every distinct token of all texts; tasks add up before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            made = pa.RecordBatch.from_pydict({"key": pa.array(map(key, found), pa.int64()), "n": pa.array(found.values(), pa.int64())})
            found.clear()
            return made

        for batch in slices(batches, "text"):
            for text in batch.column("text"):
                found.update(words(text.as_py()))
            if len(found) > KEPT:
                yield rows()
        yield rows()

    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def frequent(counts: DataFrame, most: int = COMMON) -> dict[int, int]:
    """The tokens with the highest counts: up to ``most``, whatever the number of texts or partitions.

    A small histogram of counts shows from which count on there are so few.
    """
    step = F.floor(F.log2("n") * 8)
    bound, held = None, 0
    for r in sorted(counts.groupBy(step.alias("step")).agg(F.count("*").alias("size")).collect(), reverse=True):
        held += r["size"]
        if held > most:
            break
        bound = r["step"]
    return {} if bound is None else {r["key"]: r["n"] for r in counts.filter(step >= bound).select("key", "n").collect()}


def _doc_rows(batches: Iterator[pa.RecordBatch], common: dict[int, int], total: int, mass: float, path: str) -> Iterator[pa.RecordBatch]:
    """For each document a row with the sums over common words, and a row for each other distinct word."""
    table, seen, shift = pieces(path), {}, math.log10(total + mass)
    log_mass = math.log10(mass)

    def look(word: bytes) -> tuple:
        own, chance = key(word), lattice(word, table)
        count = common.get(own)
        if count is None:
            return own, chance, 0.0, 0.0
        return None, chance, math.log10(count + 0.5) - shift, math.log10(count + 10 ** (chance + log_mass)) - shift

    names = ["key", "doc_id", "tag", "n", "chance", "tokens", "known", "base", "score"]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.float64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    for batch in slices(batches, "text", 1_000_000):
        columns = [[] for _ in names]
        for doc_id, tag, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "tag", "text"))):
            tokens, known, base, score, rare = words(text), 0, 0.0, 0.0, []
            for word, n in Counter(tokens).items():
                if (entry := seen.get(word)) is None:
                    if len(seen) >= KEPT:
                        seen.clear()
                    entry = seen[word] = look(word)
                if entry[0] is None:
                    known, base, score = known + n, base + n * entry[2], score + n * entry[3]
                else:
                    rare.append((entry[0], n, entry[1]))
            head = xxhash.xxh3_64_intdigest(f"{doc_id} {tag}") | 1
            columns[0] += [head - (1 << 63), *(r[0] for r in rare)]
            columns[1] += [doc_id] * (len(rare) + 1)
            columns[2] += [tag] * (len(rare) + 1)
            columns[3] += [None, *(r[1] for r in rare)]
            columns[4] += [None, *(r[2] for r in rare)]
            for column, value in zip(columns[5:], (len(tokens), known, base, score)):
                column += [value, *[None] * len(rare)]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def score(docs: DataFrame, training: DataFrame, path: str | None = None) -> DataFrame:
    """Score whole texts with what ``training`` teaches.

    Columns: ``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur in
    training), ``train_tokens``, ``base_score`` (smoothed word frequencies)
    and ``score`` (the lattice), both log10. With N training tokens, V
    distinct ones and m = (V + 1) / 2, a word has (c + 1/2) / (N + m) in the
    first and (c + m * p) / (N + m) in the second, p being its lattice
    probability. A null text is empty: its only token is the end. Repeated
    rows are scored alike.
    """
    counts = word_counts(training).checkpoint()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    mass, path = 0.5 * (distinct + 1), rank_path(path)
    shared = docs.sparkSession.sparkContext.broadcast(frequent(counts))
    rows = identified(docs).mapInArrow(
        lambda batches: _doc_rows(batches, shared.value, total, mass, path),
        "key long, doc_id long, tag int, n long, chance double, tokens long, known long, base double, score double",
    )
    joined = rows.join(counts.select("key", F.col("n").alias("c")), "key", "left")
    found, shift, backoff = F.coalesce("c", F.lit(0)), math.log10(total + mass), F.col("chance") + math.log10(mass)
    by_lattice = F.when(found == 0, backoff).otherwise(F.log10(found + F.pow(F.lit(10.0), backoff)))
    copies = F.count("tokens")
    sums = joined.groupBy("doc_id", "tag").agg(
        copies.alias("copies"),
        F.max("tokens").alias("n_tokens"),
        ((F.sum(F.coalesce("known", F.lit(0))) + F.sum(F.when(found > 0, F.coalesce("n", F.lit(0))).otherwise(0))) / copies).cast("long").alias("n_known"),
        (F.sum(F.coalesce("base", F.col("n") * (F.log10(found + 0.5) - shift))) / copies).alias("base_score"),
        (F.sum(F.coalesce("score", F.col("n") * (by_lattice - shift))) / copies).alias("score"),
    )
    each = sums.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return each.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document, learning from four of five folds."""
    docs = documents(spark, tables_dir)
    found = score(docs, docs.filter(~held_out(FOLD)))
    return found.select("doc_id", held_out(FOLD).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
