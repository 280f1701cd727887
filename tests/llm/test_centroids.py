"""Clusters against plain loops over whole numbers."""

import hashlib
import math
import random

from pregao.llm import centroids


def plain(vectors, clusters, rounds):
    rows = [(i, [math.floor(64 * x) for x in v]) for i, v in vectors]
    centres = [v for _, v in sorted(rows, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:clusters]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    choose = lambda v: min(range(len(centres)), key=lambda k: (far(v, centres[k]), k))
    for _ in range(rounds):
        member = [choose(v) for _, v in rows]
        for k in range(len(centres)):
            own = [v for (_, v), m in zip(rows, member) if m == k]
            if own:
                centres[k] = [sum(column) // len(own) for column in zip(*own)]
    return {i: (choose(v), far(v, centres[choose(v)])) for i, v in rows}, centres


def test_clusters(spark):
    random.seed(12)
    vectors = [(i, [random.choice([-1.5, -0.01, 0.2, 0.7]) + i % 3 for _ in range(4)]) for i in range(200)]
    odd = [(900, None), (901, [1.0]), (902, [1.0, None, 0.0, 0.0]), (903, [float("nan")] * 4), (904, [float("-inf")] * 4)]
    table = spark.createDataFrame([(*v, "x") for v in vectors + odd], "vec_id long, embedding array<double>, cluster string")
    found, centres = centroids.cluster(table, 5, 3, 4)
    expected, expected_centres = plain(vectors, 5, 3)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found.collect()} == expected
    assert centres.tolist() == expected_centres


def test_few_equal_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 0.5]), (1, [0.5, 0.5]), (None, [0.5, 3.0])], "vec_id long, embedding array<float>")
    found, centres = centroids.cluster(table, 16, 3, 2)
    assert len(centres) == 2 and sorted((r["cluster"], r["distance"]) for r in found.collect())[0][0] == 0 and found.count() == 3
    found, centres = centroids.cluster(table.limit(0), 16, 3, 2)
    assert found.collect() == [] and len(centres) == 0
