"""Periodic runs against a search of every period, on small texts."""

import hashlib
import random

import numpy as np
import pytest

from pregao.llm import periods
from tests.llm.conftest import LONG


def every_run(words):
    """All maximal stretches with each period; of equal stretches only the smallest period counts."""
    found, n = {}, len(words)
    for q in range(1, n // 2 + 1):
        begin = 0
        for i in range(n - q + 1):
            if i == n - q or words[i] != words[i + q]:
                length = i - begin + q
                if length >= max(12, 2 * q):
                    found.setdefault((begin, length), q)
                begin = i + 1
    return sorted(((s, length, q) for (s, length), q in found.items()), key=lambda r: (r[0], r[2]))


def sequences():
    random.seed(11)
    for _ in range(1500):
        letters = random.choice([1, 2, 3, 5, 40])
        words = [random.randrange(letters) for _ in range(random.randint(0, 40))]
        for _ in range(random.randint(0, 3)):
            unit = [random.randrange(letters) for _ in range(random.randint(1, 30))]
            at = random.randint(0, len(words))
            words[at:at] = (unit * 6)[: random.randint(1, 5 * len(unit))]
        yield words


def test_all_runs_are_found():
    for words in sequences():
        assert periods.find_runs(np.array(words, np.int64)) == every_run(words)


def test_only_the_first_period_stays(spark):
    text = "start " + "one two\tthree " * 5 + "one end"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "a few words only")], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in periods.collapse_documents(docs).collect()}
    assert rows[1]["text"] == "start one two three end" and [tuple(r) for r in rows[1]["runs"]] == [(1, 16, 3)]
    assert (rows[2]["text"], rows[2]["runs"]) == ("", []) and rows[3]["text"] == "a few words only"
    summary = {r["doc_id"]: r for r in periods.summarize_runs(periods.collapse_documents(docs)).collect()}
    assert tuple(summary[1])[1:6] == (1, 1, 16, 3, 5333)
    assert tuple(summary[2]) == (2, 0, None, None, None, None, *[hashlib.sha256(b"").hexdigest()] * 2)


def test_odd_and_empty_tables(odd, none):
    assert periods.collapse_documents(odd).count() == odd.count() and periods.collapse_documents(none).collect() == []
    longest = [r for r in periods.collapse_documents(odd).collect() if r["doc_id"] == 5]
    assert longest[0]["text"] == "word" and longest[0]["runs"][0]["length"] == len(LONG.split())


@pytest.mark.parametrize("words", ["a b " * 5, "a b " * 6])
def test_least_length(words):
    codes = np.array([ord(w) for w in words.split()], np.int64)
    assert periods.find_runs(codes) == ([(0, 12, 2)] if len(codes) == 12 else [])
