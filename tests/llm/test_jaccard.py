"""Groups of similar texts against a comparison of all pairs."""

import random

import numpy as np

from pregao.llm import jaccard


def plain(texts):
    sets = {}
    for k, text in texts:
        words = (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).encode().split()
        size = min(5, len(words))
        sets[k] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()
    label, changed = {k: k for k in sets}, True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if label[b] < label[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a], changed = label[b], True
    return {k: (len(s), label[k]) for k, s in sets.items()}


def near_texts():
    random.seed(13)
    word = lambda: random.choice("abcdefghijklmnopqrstuvwxyzABCDE") + random.choice("xyz")
    passage = [word() for _ in range(40)]
    texts = ["", None, " \n", "One two", "one  TWO", "one two three"]
    for _ in range(25):
        base = [word() for _ in range(random.randint(3, 120))]
        base[3:3] = random.choice([[], passage])
        for _ in range(random.randint(1, 8)):
            copy = list(base)
            for _ in range(random.randint(0, 4)):
                at = random.randrange(len(copy))
                copy[at : at + random.randint(0, 1)] = random.choice([[], [word()]])
            texts.append(" ".join(copy))
    random.shuffle(texts)
    return list(enumerate(texts))


def test_groups_equal_a_comparison_of_all_pairs(spark):
    texts = near_texts()
    found = jaccard.similar_documents(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()} == plain(texts)


def test_search_finds_all_possible_pairs():
    rng = np.random.default_rng(14)
    points = rng.integers(0, 4, (700, jaccard.GROUPS)).astype(np.uint32)
    points[350:] = points[:350] + (rng.random((350, jaccard.GROUPS)) < 0.1)
    linked, sizes = rng.integers(0, 300, 700), points.sum(1).astype(int)
    expected = {
        (a, b) for a in range(700) for b in range(a)
        if linked[a] != linked[b] and 180 * np.minimum(points[a], points[b]).sum() >= 80 * (sizes[a] + sizes[b])
    }
    found = list(zip(*jaccard.search(points, linked, 80)))
    assert {(max(p), min(p)) for p in found} == expected and len(found) == len(expected) > 300


def test_odd_and_empty_tables(odd, none):
    assert jaccard.similar_documents(odd).count() == odd.count() and jaccard.similar_documents(none).collect() == []
