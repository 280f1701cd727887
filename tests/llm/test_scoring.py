"""Document scores as probabilities, and the tokens that are sent to every task."""

import base64
import itertools
import math

from pregao.llm import scoring


def _vocabulary(tmp_path, *pieces):
    path = tmp_path / "pieces.tiktoken"
    path.write_text("".join(f"{base64.b64encode(p).decode()} {rank}\n" for rank, p in enumerate(pieces)))
    return str(path)


def test_probabilities_add_up_to_one_at_most(tmp_path):
    table = scoring.pieces(_vocabulary(tmp_path, b" ", b"a", b"b", b" a", b"ab"))
    words = (bytes(w) for size in range(1, 12) for w in itertools.product(b"ab", repeat=size))
    total = sum(10 ** scoring.lattice(word, table) for word in words)
    assert 0.5 < total and total + 10 ** scoring.lattice(scoring.END, table) <= 1


def test_scores_equal_plain_sums(spark, tmp_path):
    path = _vocabulary(tmp_path, b" ", b"a", b"b", b" a", b"ab")
    texts = ["a ab", "ab ab b", "", None, "bb a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    training, table = [w for t in texts[:3] for w in scoring.words(t)], scoring.pieces(path)
    mass = 0.5 * (len(set(training)) + 1)
    share = lambda w: (training.count(w) + mass * 10 ** scoring.lattice(w, table)) / (len(training) + mass)
    for r in scoring.score(docs, docs.filter("doc_id < 3"), path).collect():
        assert math.isclose(r["score"], sum(math.log10(share(w)) for w in scoring.words(texts[r["doc_id"]] or "")))


def test_only_the_most_frequent_tokens_are_collected(spark):
    counts = spark.createDataFrame([(k, 1 + 1000 // (k + 1)) for k in range(2000)], "key long, n long")
    found = scoring.frequent(counts, 100)
    assert 50 < len(found) <= 100 and sorted(found) == list(range(len(found))) and found[0] == 1001
    assert scoring.frequent(counts, 5000).keys() == set(range(2000)) and scoring.frequent(counts.filter("n = 1"), 10) == {}
