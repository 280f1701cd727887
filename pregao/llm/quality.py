"""Quality rules for documents, kept as a ledger of failure bits.

Every rule is evaluated once. The ledger stores the measurements and one bit
per failed rule, so policies can be versioned, compared and ablated later by
bitwise operations alone, without reading a text again. Everything here is a
DataFrame expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.llm.corpus import documents

#: Words of a window whose repetition counts.
WINDOW = 5
#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"
#: White space between words, a blank aside.
BREAKS = "\t\n\x0b\x0c\r"

#: Rules in bit order: name and the condition that fails a document. Append new rules, never reorder.
RULES = {
    "few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "symbols": "2 * n_symbols > n_words",
    "shouting": "n_upper > n_lower and n_words >= 10",
    "exclamations": "3 * n_exclamations > n_words and n_words >= 10",
    "repeated_lines": "3 * n_dup_lines > n_lines",
    "word_length": "word_chars > 30 * n_words or (word_chars < 2 * n_words and n_words >= 10)",
}


@dataclass(frozen=True)
class Policy:
    """Which rules count. A document fails if it breaks one of ``hard``, or ``most`` or more of ``soft``."""

    name: str
    hard: tuple[str, ...]
    soft: tuple[str, ...] = ()
    most: int = 2


BASIC = Policy("basic-1", ("few_words", "repeated_passages"))
STANDARD = Policy("standard-1", (*BASIC.hard, "symbols", "shouting", "exclamations", "repeated_lines"), ("word_length",), 1)


def bits(names: tuple[str, ...]) -> int:
    """Mask of the named rules; an unknown name raises an error."""
    order = list(RULES)
    return sum(1 << order.index(name) for name in names)


def _characters(text: Column, wanted: str) -> Column:
    """How many characters of ``text`` are in ``wanted``."""
    return (F.length(text) - F.length(F.translate(text, wanted, ""))).cast("long")


def _with_repeated_words(rows: DataFrame) -> DataFrame:
    """Replace ``hashes``, one per word, by ``n_repeat_words``: words in a window found at least twice.

    Each step is a column of its own, so that no array is built again for
    every element that looks at its neighbours. Only texts with a repeated
    window are sorted.
    """
    last = F.size("hashes") - WINDOW
    window = lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)])
    none = F.expr("array()").cast("array<bigint>")
    rows = rows.withColumn("windows", F.when(last > 0, F.transform(F.sequence(F.lit(0), last), window)).otherwise(none)).drop("hashes")
    ordered = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = rows.withColumn("ordered", F.when(repeats, ordered)).drop("windows")
    same = lambda x, i: F.coalesce(x["hash"] == F.get("ordered", i)["hash"], F.lit(False))
    twice = F.filter("ordered", lambda x, i: same(x, i - 1) | same(x, i + 1))
    rows = rows.withColumn("begins", F.sort_array(F.transform(twice, lambda x: x["at"]))).drop("ordered")
    added = F.transform("begins", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("begins", i + 1) - at, F.lit(WINDOW))))
    total = F.aggregate(added, F.lit(0).cast("long"), lambda so_far, x: so_far + x)
    return rows.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop("begins")


def measure(docs: DataFrame) -> DataFrame:
    """Measurements of each text, by ``doc_id``; a null text counts as empty."""
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    split = text.select(
        "doc_id",
        F.array_remove(F.split(F.translate("text", BREAKS, " " * len(BREAKS)), " "), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.trim(F.translate(line, BREAKS, " " * len(BREAKS))) != "").alias("lines"),
        _characters(F.col("text"), SYMBOLS).alias("n_symbols"),
        _characters(F.col("text"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_upper"),
        _characters(F.col("text"), "abcdefghijklmnopqrstuvwxyz").alias("n_lower"),
        _characters(F.col("text"), "!").alias("n_exclamations"),
        (F.length("text") - _characters(F.col("text"), " " + BREAKS)).cast("long").alias("word_chars"),
    )
    hashed = split.withColumns({
        "n_words": F.size("words").cast("long"),
        "n_lines": F.size("lines").cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "hashes": F.transform("words", lambda w: F.xxhash64(w)),
    }).drop("words", "lines")
    return _with_repeated_words(hashed)


def ledger(docs: DataFrame) -> DataFrame:
    """Measurements and ``failed``, the bits of all rules that a document breaks."""
    failed = reduce(
        Column.bitwiseOR, [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())]
    )
    return measure(docs).withColumn("failed", failed.cast("long"))


def passes(failed: Column, policy: Policy) -> Column:
    """The verdict of a policy on failure bits."""
    hard = failed.bitwiseAND(bits(policy.hard)) == 0
    return hard & (F.bit_count(failed.bitwiseAND(bits(policy.soft))) < policy.most)


def ablations(rows: DataFrame, policy: Policy) -> DataFrame:
    """What each hard rule of a policy adds: documents it fails, and those that no other hard rule fails."""
    hard = F.col("failed").bitwiseAND(bits(policy.hard))
    counts = rows.groupBy(hard.alias("failed")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(bits((n,))).alias("bit")) for n in policy.hard]))
    return (
        counts.select("failed", "count", rules.alias("r"))
        .groupBy("r.rule")
        .agg(
            F.coalesce(F.sum(F.when(F.expr("failed & r.bit") != 0, F.col("count"))), F.lit(0)).alias("fails"),
            F.coalesce(F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count"))), F.lit(0)).alias("fails_alone"),
        )
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failure bits and verdicts of the basic and the standard policy for every document."""
    rows = ledger(documents(spark, tables_dir))
    base_failed = ~passes(F.col("failed"), BASIC)
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & passes(F.col("failed"), STANDARD)).alias("kept"), "failed",
    )
