"""K-means on bit planes against the same rounds in plain Python."""

import math
import random
from hashlib import sha256

import numpy as np
import pytest

from reliefcost.llm import bit_planes, queries

SCHEMA = "vec_id long, embedding array<double>, key string, planes int"


def by_hand(rows, clusters=16, rounds=3, seed=1):
    whole = [(k, [math.floor(64 * x) for x in v]) for k, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted((k is None, sha256(f"{seed}:{k}".encode()).hexdigest(), v) for k, v in whole)
    centroids = [v for _, _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in whole:
            members.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(members[i]) for x in zip(*members[i])] if i in members else c for i, c in enumerate(centroids)]
    found = [(k, *reversed(nearest(v))) for k, v in whole]
    sums = [sum(d for _, c, d in found if c == i) for i in range(len(centroids))]
    return [(k, c, d, sums[c], sum(sums), sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for k, c, d in found]


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: (r[0] is None, r))


@pytest.mark.parametrize("spread", [0.3, 40.0])
def test_matches_plain_rounds(spark, spread):
    rng = random.Random(7)
    rows = [(i, [rng.gauss(i % 5 * spread, spread) for _ in range(64)]) for i in range(120)]
    rows += [(3, rows[3][1]), (None, rows[4][1]), (200, None), (201, [0.5] * 63), (202, [0.5] * 63 + [None]), (203, [float("nan")] * 64)]
    rows += [(204, [float("inf")] + [0.0] * 63), (205, []), (206, [0.0] * 64), (207, [-1e-9] * 64)]
    table = spark.createDataFrame([(k, v, "x", 1) for k, v in rows], SCHEMA).repartition(5)
    assert _sorted(bit_planes.cluster_vectors(table).collect()) == _sorted(by_hand(rows))


def test_few_and_no_vectors(spark):
    rows = [(i, [i / 7] * 64) for i in range(3)]
    table = spark.createDataFrame([(k, v, "x", 1) for k, v in rows], SCHEMA)
    assert _sorted(bit_planes.cluster_vectors(table).collect()) == _sorted(by_hand(rows))
    nothing = bit_planes.cluster_vectors(table.where("vec_id > 5"))
    assert nothing.collect() == [] and nothing.dtypes == bit_planes.cluster_vectors(table).dtypes


def test_dot_products_are_exact():
    rng = np.random.default_rng(3)
    a, b = rng.integers(-(2**20), 2**20, (30, 64)), rng.integers(-3, 4, (9, 64))
    found = bit_planes.dot_products(bit_planes.planes_of(a)[:, None], bit_planes.planes_of(b)[None])
    assert (found == a @ b.T).all()
    with pytest.raises(ValueError, match="exact"):
        bit_planes.planes_of(np.full((1, 64), 2**40))


def test_query_on_table(spark, sf001):
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    assert _sorted(queries.vector_clusters(spark, sf001).collect()) == _sorted(by_hand(rows))
