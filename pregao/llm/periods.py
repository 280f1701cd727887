"""Periodic runs: stretches of a text that repeat with a fixed period, such as looped phrases.

A run of period q agrees with itself shifted by q words, over at least six
words. Equal word sequences ("seeds") therefore show where runs can be. Seeds
are sought in classes of shifts: the longer the shift, the longer the overlap
that a run guarantees, so the longer the seed. Each pair of equal seeds marks a
diagonal, which is extended both ways to its full length. A table of the
furthest word covered for each shift keeps later pairs from extending it again.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pregao.llm.corpus import identified

#: Fewest words of a run.
LEAST = 12
RUNS = "array<struct<start:long,length:long,period:long>>"


def _names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Small numbers that are equal where both parts are equal."""
    return np.unique(left * (len(left) + len(right) + 1) + right, return_inverse=True)[1]


def _seed_pairs(names: np.ndarray, seed: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Position and shift of equal seeds that are ``low`` to ``high - 1`` words apart.

    Only every ``seed``-th position starts a pair: a run's overlap is long
    enough to hold one of them with its whole seed.
    """
    width = len(names) + high
    places = np.sort(names * width + np.arange(len(names)))
    starts = np.arange(0, len(names), seed)
    begin, end = (np.searchsorted(places, names[starts] * width + starts + shift) for shift in (low, high))
    many = end - begin
    at = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many - begin, many)
    first = np.repeat(starts, many)
    return first, places[at] % width - first


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two sequences of one length share from their beginning."""
    at, size = 0, 32
    while at < len(a):
        differ = a[at : at + size] != b[at : at + size]
        if differ.any():
            return at + int(differ.argmax())
        at, size = at + size, size * 2
    return len(a)


def _is_repeated(words: np.ndarray) -> bool:
    """Whether a word sequence is a shorter one repeated."""
    rest, factor = len(words), 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor == 0:
            step = len(words) // factor
            if (words[step:] == words[:-step]).all():
                return True
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return False


def find_runs(codes: np.ndarray, least: int = LEAST) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` of a sequence of word numbers, in that order by start, then period.

    A run has ``max(least, 2 * period)`` words or more, ``period`` is its
    smallest, and no neighbouring word continues it. ``least`` is at least 12.
    """
    n, found = len(codes), []
    if n < least:
        return found
    names = _names(_names(codes[:-2], codes[1:-1]), codes[2:])
    if len(np.unique(_names(names[:-3], names[3:]))) == n - 5:  # no six words occur twice
        return found
    seed, low = 3, 1
    while low <= n // 2:
        first, shift = _seed_pairs(names, seed, low, 4 * seed)
        # Within a run of a period up to the seed's length, a longer shift can only repeat that run.
        reach = np.zeros(n + 1, np.int64)
        for start, length, period in found:
            if period <= seed:
                reach[start] = max(reach[start], start + length)
        open_ = np.maximum.accumulate(reach)[first] < first + shift + seed
        first, shift = first[open_], shift[open_]
        order = np.lexsort((first, shift))
        first, shift = first[order], shift[order]
        edges = np.flatnonzero(np.diff(shift, prepend=0, append=n + 1))
        for a, b in zip(edges[:-1], edges[1:]):
            at, q = a, int(shift[a])
            while at < b:
                i = int(first[at])
                begin = i - _agreement(codes[:i][::-1], codes[q : i + q][::-1])
                covered = i + _agreement(codes[i : n - q], codes[i + q :])
                length = covered - begin + q
                if length >= max(least, 2 * q) and not _is_repeated(codes[begin : begin + q]):
                    found.append((begin, length, q))
                at = a + int(np.searchsorted(first[a:b], covered, "right"))
        if len(names) <= seed:
            break
        names = _names(names[:-seed], names[seed:])
        seed, low = 2 * seed, 4 * seed
        if names.max() == len(names) - 1:  # all seeds differ, so all longer ones do
            break
    return sorted(found, key=lambda run: (run[0], run[2]))


def _collapsed(text: str | None, least: int) -> tuple[list[dict], str]:
    words = (text or "").encode().split()
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    runs = find_runs(codes, least)
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    kept = compress(words, np.cumsum(edges)[:-1] == 0) if runs else words
    return [{"start": s, "length": n, "period": q} for s, n, q in runs], b" ".join(kept).decode()


def collapse(text: Column, least: int = LEAST) -> Column:
    """Struct of a text's ``runs`` and its ``text`` with only the first period of each run.

    Words end at ASCII white space, and one space joins the words that stay. A
    null text reads as empty: no runs, and an empty text.
    """

    @F.arrow_udf(f"struct<runs:{RUNS},text:string>")
    def of(texts: pa.Array) -> pa.Array:
        runs, kept = [], []
        for text in texts:
            found, rest = _collapsed(text.as_py(), least)
            runs.append(found)
            kept.append(rest)
        entry = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        return pa.StructArray.from_arrays([pa.array(runs, pa.list_(entry)), pa.array(kept, pa.string())], ["runs", "text"])

    return of(text)


def collapse_documents(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``doc_id``, ``tag`` (tells apart rows that share an id), ``runs`` and the collapsed ``text`` of each document.

    Repeated rows and rows without an id each get a row of their own.
    """
    return identified(docs).select("doc_id", "tag", collapse(F.col("text"), least).alias("found")).select("doc_id", "tag", "found.*")


def summarize_runs(found: DataFrame) -> DataFrame:
    """Number of runs, the longest run and digests of all runs and of the collapsed text, per document."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"), longest.alias("longest"),
    ).select(
        "doc_id", "n_runs", (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
