"""Language identification by a bidirectional gated recurrent network over bytes.

Two small recurrent layers read each text forwards and backwards. Every byte
position gets language probabilities, whose mean over the text is the document's.
Training is backpropagation through time in numpy on a bounded sample of
labelled rows; inference covers every byte of every text on the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.llm.corpus import documents, held_out, text_bytes

UNKNOWN = "und"
#: Units of each direction, and positions over which a state is carried.
UNITS, SPAN = 8, 128
#: Expected number of labelled documents to learn from for each language, and passages from each.
SAMPLE, PASSAGES = 400, 4
FOLD = 0
#: Bytes that are labelled at a time.
BLOCK = 1 << 18


def _sigmoid(x: np.ndarray) -> np.ndarray:
    np.multiply(x, 0.5, out=x)
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


@dataclass
class Network:
    """Weights of both directions and of the output layer; ``languages`` names the outputs.

    ``inputs[d]`` (3U x 257) is what each byte adds to the update gate, reset
    gate and candidate of direction ``d``; the last column stands for padding.
    """

    languages: list[str]
    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, languages: list[str], seed: int = 7) -> Network:
        rng, kinds = np.random.default_rng(seed), len(languages)
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        return cls(languages, draw(2, 3 * UNITS, 257), draw(2, 3 * UNITS, UNITS), draw(kinds, 2 * UNITS), np.zeros((kinds, 1), np.float32))

    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.output, self.bias]

    def states(self, codes: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """States (2U x positions x columns) for byte codes (positions x columns); ``keep`` returns gates to learn from."""
        span, width = codes.shape
        hidden, gates = np.empty((2 * UNITS, span, width), np.float32), []
        for way in (0, 1):
            state = np.zeros((UNITS, width), np.float32)
            for t in range(span) if way == 0 else range(span - 1, -1, -1):
                given, carried = self.inputs[way].take(codes[t], axis=1, mode="clip"), self.recurrent[way] @ state
                gate = given[: 2 * UNITS]
                gate += carried[: 2 * UNITS]
                _sigmoid(gate)
                update, reset = gate[:UNITS], gate[UNITS:]
                new = np.tanh(given[2 * UNITS :] + reset * carried[2 * UNITS :])
                if keep:
                    gates.append((way, t, state, update, reset, new, carried[2 * UNITS :]))
                state = new + update * (state - new)
                hidden[way * UNITS : (way + 1) * UNITS, t] = state
        return hidden, gates

    def probabilities(self, hidden: np.ndarray) -> np.ndarray:
        """Language probabilities (languages x positions) of flattened states."""
        scores = self.output @ hidden + self.bias
        scores -= scores.max(0)
        np.exp(scores, out=scores)
        scores /= scores.sum(0)
        return scores

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy over all positions, through time."""
        hidden, gates = self.states(codes, keep=True)
        flat = hidden.reshape(2 * UNITS, -1)
        error = self.probabilities(flat)
        error[np.tile(labels, len(codes)), np.arange(error.shape[1])] -= 1
        error *= (codes.ravel() < 256) / max(1, (codes < 256).sum())
        inputs, recurrent = np.zeros_like(self.inputs), np.zeros_like(self.recurrent)
        above, later = (self.output.T @ error).reshape(hidden.shape), None
        for way, t, before, update, reset, new, carried in reversed(gates):
            if later is None or later[0] != way:
                later = (way, np.zeros_like(before))
            down = above[way * UNITS : (way + 1) * UNITS, t] + later[1]
            d_new = down * (1 - update) * (1 - new * new)
            d_update = down * (before - new) * update * (1 - update)
            d_reset = d_new * carried * reset * (1 - reset)
            d_given = np.concatenate([d_update, d_reset, d_new])
            d_carried = np.concatenate([d_update, d_reset, d_new * reset])
            np.add.at(inputs[way].T, codes[t], d_given.T)
            recurrent[way] += d_carried @ before.T
            later = (way, down * update + self.recurrent[way].T @ d_carried)
        return [inputs, recurrent, error @ flat.T, error.sum(1, keepdims=True)]


def fit(passages: list[bytes], labels: list[str], steps: int = 250, width: int = 128, seed: int = 7) -> Network:
    """Learn from labelled passages; every step draws the languages evenly."""
    languages = sorted(set(labels))
    network, rng = Network.start(languages, seed), np.random.default_rng(seed)
    codes = np.full((len(passages), SPAN), 256)
    for row, passage in zip(codes, passages):
        row[: len(passage[:SPAN])] = np.frombuffer(passage[:SPAN], np.uint8)
    kinds = np.array([languages.index(x) for x in labels])
    members = [np.flatnonzero(kinds == k) for k in range(len(languages))]
    first, second = ([np.zeros_like(w) for w in network.weights()] for _ in range(2))
    for step in range(1, steps + 1):
        drawn = np.concatenate([rng.choice(m, -(-width // len(members))) for m in members])
        rate = 0.02 * (1 - step / (steps + 1)) + 0.001
        for weight, slope, mean, square in zip(network.weights(), network.gradients(codes[drawn].T, kinds[drawn]), first, second):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return network


def sample(docs: DataFrame) -> list[tuple[str, str]]:
    """Passages with their language, from about ``SAMPLE`` labelled documents of each language outside the held-out fold.

    Documents are drawn by a hash of their id at a rate that follows from the
    language's count; the passages lie evenly over the whole text.
    """
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(FOLD))
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return []
    rates = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, SAMPLE / n))])
    drawn = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.get(F.array(rates[F.col("lang")]), F.lit(0)) * 1_000_000)
    size = F.length("text")
    parts = F.array(*[F.substring(F.col("text"), (size * k / PASSAGES).cast("int") + 1, F.lit(SPAN)) for k in range(PASSAGES)])
    rows = drawn.select("lang", F.explode(F.array_distinct(parts)).alias("part")).filter("part <> ''").collect()
    return sorted((r["part"], r["lang"]) for r in rows)


def train(docs: DataFrame) -> Network | None:
    """A network learnt from the sample, or ``None`` when no document has a language."""
    rows = sample(docs)
    return fit([part.encode() for part, _ in rows], [lang for _, lang in rows]) if rows else None


def _pooled(network: Network, texts: pa.Array) -> np.ndarray:
    """Mean language probabilities of each text (texts x languages)."""
    raw, ends = text_bytes(texts)
    total = np.zeros((len(texts), len(network.languages)))
    # every text begins in a column of its own and is padded at its end, so its neighbours don't matter
    columns = -(-np.diff(ends) // SPAN)
    owners = np.repeat(np.arange(len(texts)), columns)
    begins = ends[owners] + (np.arange(len(owners)) - (columns.cumsum() - columns)[owners]) * SPAN
    for at in range(0, len(owners), BLOCK // SPAN):
        own = owners[at : at + BLOCK // SPAN]
        places = begins[at : at + BLOCK // SPAN] + np.arange(SPAN)[:, None]
        inside = places < ends[own + 1]
        codes = np.where(inside, raw[np.minimum(places, len(raw) - 1)], 256)
        hidden, _ = network.states(codes)
        found = network.probabilities(hidden.reshape(2 * UNITS, -1)).reshape(-1, *codes.shape)
        np.add.at(total, own, (found * inside).sum(1, dtype=np.float64).T)
    return total / np.maximum(1, np.diff(ends))[:, None]


def readable(text: Column) -> Column:
    """Whether a text has a letter; null texts have none."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict(text: Column, network: Network | None) -> Column:
    """Struct of ``lang`` and ``score``; texts that are null or have no letter are ``und`` with score 0."""

    @F.arrow_udf("struct<lang:string,score:double>")
    def label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            pooled = _pooled(network, texts)
            best = pooled.argmax(1)
            names = pa.array(network.languages).take(pa.array(best))
            scores = pa.array(np.clip(pooled[np.arange(len(best)), best], 0, 1))
            yield pa.StructArray.from_arrays([names.cast(pa.string()), scores], ["lang", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    return unknown if network is None else F.when(readable(text), label(F.coalesce(text, F.lit("")))).otherwise(unknown)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language and its probability for every document, learnt from four of five folds."""
    docs = documents(spark, tables_dir)
    found = docs.select("doc_id", held_out(FOLD).alias("held_out"), predict(F.col("text"), train(docs)).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))
