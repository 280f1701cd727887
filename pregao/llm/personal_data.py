"""Find personal data with patterns and a weakly supervised span classifier.

Strict patterns find mail addresses, network addresses, card and phone numbers.
Wider patterns propose more spans: numbers written without country code, card
numbers with a typing error, and credentials. Three labelers vote on each
proposal: its format, a gazetteer and its context. Expectation-maximisation
estimates how reliable the labelers are, and the labels that follow train a
classifier of kind, votes and shape, which decides on the proposals. Texts are
only touched by DataFrame expressions; the estimates work on a small table of counts.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.llm.corpus import documents

_LOCAL = r"[A-Za-z0-9._%+-]"
#: Kinds in order, with the pattern that finds them. Possessive loops keep very long texts linear.
STRICT = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++|(?<=[0-9])\G[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Proposals for the classifier. Credentials are a kind of their own.
WIDER = {
    "phone": r"(?<![0-9+(.-])(?<!\+[0-9]{1,3}[ -]?)\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])",
    "secret": r"\bAKIA[0-9A-Z]{16}\b|(?i)\b(?:password|passwd|token|secret|api_key)\b ?[=:] ?[^\s]{8,}+",
}
KINDS = [*STRICT, "secret"]
#: Formats that speak for a proposal that the strict rules don't cover.
FORMAT = {"phone": r"^\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}$", "secret": r"^(?=.*[0-9])(?=.*[A-Za-z]).{16,}$"}
#: What a proposal of each kind contains if the gazetteer knows it: issuers' first digits, area codes, key names.
GAZETTEER = {"card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6)", "phone": r"^\(?[2-9]", "secret": r"^(?:AKIA|password|passwd|token|secret|api_key)"}
#: Words shortly before a proposal that speak for its kind.
CONTEXT = {
    "card": r"(?i)card|visa|credit|karte|carte|tarjeta",
    "phone": r"(?i)phone|call|tel|fax|mobile|anruf|appel",
    "secret": r"(?i)login|user|key|credential|config",
}
#: Characters before a proposal that count as context, and rounds of estimation.
NEARBY, ROUNDS = 30, 30


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def add(total: Column, k: Column) -> Column:
        digit = F.substring(F.reverse(digits), k, F.lit(1)).cast("int") * F.when(k % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        return found.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|(?<=0))(?:\.|$)){4}$")
    if kind == "card":
        return luhn(_digits(found))
    return F.length(_digits(found)).between(9, 15) if kind == "phone" else F.lit(True)


def _spans(text: Column, kind: str, pattern: str, strict: bool) -> Column:
    """Matches with their place in code points: what lies between matches gives the distances."""
    gaps = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(gaps, matches, lambda gap, found: F.struct(F.length(gap).alias("gap"), found.alias("found")))
    span = "struct<kind:int,start:int,end:int,strict:boolean,found:string>"
    start = F.struct(F.lit(0).alias("at"), F.expr("array()").cast(f"array<{span}>").alias("out"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        end = begin + F.coalesce(F.length(x["found"]), F.lit(0))
        one = F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), begin.alias("start"), end.alias("end"),
            (F.lit(strict) & _valid(kind, x["found"])).alias("strict"), x["found"].alias("found"),
        )
        return F.struct(end.alias("at"), F.when(x["found"].isNull(), state["out"]).otherwise(F.concat(state["out"], F.array(one))).alias("out"))

    none = F.expr("array()").cast(f"array<{span}>")
    return F.when(text.rlike(pattern), F.aggregate(steps, start, step, lambda state: state["out"])).otherwise(none)


def proposals(docs: DataFrame) -> DataFrame:
    """Per document the array ``spans``: kind, place, whether the strict rules hold, votes and shape."""
    text = F.coalesce("text", F.lit(""))
    found = [_spans(F.col("text"), kind, pattern, True) for kind, pattern in STRICT.items()]
    found += [_spans(F.col("text"), kind, pattern, False) for kind, pattern in WIDER.items()]
    rows = docs.select("doc_id", text.alias("text")).withColumn("spans", F.concat(*found))

    def described(x: Column) -> Column:
        before = F.substring(F.col("text"), F.greatest(x["start"] - NEARBY, F.lit(0)) + 1, F.least(x["start"], F.lit(NEARBY)))
        by_kind = lambda patterns, value, other: F.coalesce(
            *[F.when(x["kind"] == KINDS.index(k), F.when(value.rlike(p), "1").otherwise(other)) for k, p in patterns.items()], F.lit("-")
        )
        votes = F.concat(F.when(x["strict"], "1").when(by_kind(FORMAT, x["found"], "0") == "1", "1").otherwise("0"), by_kind(GAZETTEER, x["found"], "0"), by_kind(CONTEXT, before, "-"))
        shape = F.concat_ws(
            "/", F.least(F.length(_digits(x["found"])), F.lit(20)).cast("string"), F.when(x["found"].rlike("[ ().-]"), "parted").otherwise("solid")
        )
        return F.struct(x["kind"], x["start"], x["end"], x["strict"], votes.alias("votes"), shape.alias("shape"))

    return rows.select("doc_id", F.transform("spans", described).alias("spans"))


def reliabilities(counts: dict[tuple[int, str], int]) -> dict[tuple[int, str], float]:
    """Probability that a proposal of each kind and vote pattern is right, by expectation-maximisation.

    Labelers are taken to err independently given the truth; ``-`` abstains.
    """
    right = {key: (key[1].count("1") + 0.5) / (len(key[1]) - key[1].count("-") + 1) for key in counts}
    for _ in range(ROUNDS if counts else 0):
        share, votes = defaultdict(lambda: [1.0, 1.0]), defaultdict(lambda: [1.0, 1.0])
        for (kind, pattern), n in counts.items():
            for truth, weight in ((1, right[kind, pattern]), (0, 1 - right[kind, pattern])):
                share[kind][truth] += n * weight
                for labeler, vote in enumerate(pattern):
                    if vote != "-":
                        votes[labeler, truth][int(vote)] += n * weight
        for kind, pattern in counts:
            odds = math.log(share[kind][1] / share[kind][0])
            for labeler, vote in enumerate(pattern):
                if vote != "-":
                    yes, no = votes[labeler, 1], votes[labeler, 0]
                    odds += math.log(yes[int(vote)] / sum(yes)) - math.log(no[int(vote)] / sum(no))
            right[kind, pattern] = 1 / (1 + math.exp(-max(-50.0, min(50.0, odds))))
    return right


def train(found: DataFrame) -> list[str]:
    """Which ``kind|votes|shape`` the classifier takes for personal data.

    It is a naive Bayes classifier of votes and shape within each kind, learnt
    from the estimated labels. There are few such combinations at any corpus size.
    """
    rows = found.select(F.explode("spans").alias("s")).groupBy("s.kind", "s.votes", "s.shape").count().collect()
    counts = defaultdict(int)
    for r in rows:
        counts[r["kind"], r["votes"]] += r["count"]
    right, seen = reliabilities(counts), defaultdict(lambda: [0.5, 0.5])
    for r in rows:
        chance = right[r["kind"], r["votes"]]
        for feature in (r["kind"], (r["kind"], r["shape"])):
            seen[feature][1] += r["count"] * chance
            seen[feature][0] += r["count"] * (1 - chance)
    odds = lambda pair: math.log(pair[1] / pair[0])
    taken = []
    for r in rows:
        chance = min(max(right[r["kind"], r["votes"]], 1e-9), 1 - 1e-9)
        if odds((1 - chance, chance)) + odds(seen[r["kind"], r["shape"]]) - odds(seen[r["kind"]]) > 0:
            taken.append(f"{r['kind']}|{r['votes']}|{r['shape']}")
    return sorted(taken)


def personal_spans(docs: DataFrame) -> DataFrame:
    """Spans of each document, by start: ``base`` by the strict rules alone, ``spans`` with what the classifier adds.

    A proposal that overlaps a strict span is left out. Null texts have none.
    """
    found = proposals(docs).checkpoint()
    taken = F.array(*[F.lit(x) for x in train(found)]).cast("array<string>")
    base = found.withColumn("base", F.filter("spans", lambda x: x["strict"]))
    label = lambda x: F.concat_ws("|", x["kind"].cast("string"), x["votes"], x["shape"])
    free = lambda x: ~F.exists("base", lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"]))
    added = F.filter("spans", lambda x: ~x["strict"] & F.array_contains(taken, label(x)) & free(x))
    order = lambda spans: F.sort_array(F.transform(spans, lambda x: F.struct(x["start"], x["kind"], x["end"])))
    return base.select("doc_id", order(F.col("base")).alias("base"), order(F.concat("base", added)).alias("spans"))


def spelled(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and place of personal data in every document."""
    found = personal_spans(documents(spark, tables_dir))
    count = lambda k: F.size(F.filter("base", lambda x: x["kind"] == k)).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{name}") for k, name in enumerate(STRICT)],
        F.sha2(spelled(F.col("base")), 256).alias("base_sha256"), spelled(F.col("spans")).alias("spans"),
    )
