"""Links and nearest neighbours of vectors against exact computation."""

import numpy as np
import pyarrow as pa

from tidewake.llm.embedding_links import SURE, Codes, encode, link_vectors
from tidewake.llm.neighbours import nearest

SCHEMA = "vec_id long, embedding array<float>, label int"
ODD = [
    (90_000, None, 1), (90_001, [0.0] * 32, 1), (90_002, [float("nan")] + [1.0] * 31, 1), (90_003, [None] + [1.0] * 31, 1),
    (90_004, [float("inf")] + [1.0] * 31, 1), (90_005, [1.0] * 32, None), (90_006, [], 1), (90_100, None, None), (90_200, [0.0] * 32, 2),
]


def clustered(n, seed, spread):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((n // 8, 32))
    return (centres[rng.integers(0, len(centres), n)] + spread * rng.standard_normal((n, 32))).astype(np.float32)


def test_links_equal_all_pairs(spark):
    x = clustered(600, 1, 0.12)
    x[500:560] = x[7]
    labels = np.arange(600) % 3
    rows = [(i, x[i].tolist(), int(labels[i])) for i in range(600)]
    got = {r["vec_id"]: r for r in link_vectors(spark.createDataFrame(rows + ODD, SCHEMA).repartition(4)).collect()}
    assert len(got) == len(rows) + len(ODD)
    u = x.astype(np.float64)
    u /= np.linalg.norm(u, axis=1, keepdims=True)
    near = (u @ u.T >= 0.93) & (labels[:, None] == labels) & ~np.eye(600, dtype=bool)
    lowest = np.arange(600)
    while (lower := np.minimum(lowest, np.where(near, lowest, 600).min(axis=1))).tolist() != lowest.tolist():
        lowest = lower
    counts = np.array([got[i]["n_links"] for i in range(600)])
    assert (counts <= near.sum(axis=1)).all() and counts.sum() >= 0.995 * near.sum() > 1000
    assert np.mean([got[i]["component_id"] == lowest[i] for i in range(600)]) > 0.99
    assert all(got[i]["kept"] == (got[i]["component_id"] == i) for i in got)
    assert all((got[i]["n_links"], got[i]["component_id"]) == (0, i) for i, *_ in ODD)


def test_few_links_are_missed_in_many_dimensions(spark):
    rng = np.random.default_rng(3)
    a, b = rng.standard_normal((2, 3000, 256))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= a * (a * b).sum(axis=1, keepdims=True)
    b = 0.9301 * a + np.sqrt(1 - 0.9301**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(np.concatenate([a, b]))]
    assert link_vectors(spark.createDataFrame(rows, SCHEMA)).where("n_links = 0").count() <= 2 * 8


def test_codes_estimate_inner_products_without_bias_and_within_bounds():
    rng = np.random.default_rng(5)
    for dim in (1, 24, 64, 200):
        a, b = rng.standard_normal((2, 4000, dim))
        b = a + rng.uniform(0, 2, 4000)[:, None] * b
        a, b = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (a, b))
        codes = Codes(pa.chunked_array([encode(a), encode(b)]))
        i, j = np.arange(4000), np.arange(4000, 8000)
        product, bound = (a * b).sum(axis=1), codes.at_most(i, j)
        assert (bound >= product - 1e-9).mean() > 0.999
        if dim > 1:
            margin = SURE * np.sqrt(codes.spread[j] + codes.step[i] ** 2 / 4) / codes.factor[j]
            assert abs((bound - margin - product).mean()) < 0.01


def exact(x, ids, q, k):
    d = np.sqrt(((x.astype(np.float64) - x[q].astype(np.float64)) ** 2).sum(axis=1))
    return [(int(ids[i]), d[i]) for i in np.lexsort((ids, d)) if i != q][:k]


def test_nearest_finds_most_true_neighbours(spark):
    x = clustered(4000, 2, 0.4)
    ids = np.arange(4000)
    rows = spark.createDataFrame([(i, x[i].tolist(), 0) for i in range(4000)] + ODD, SCHEMA).repartition(4)
    got = nearest(rows.where("vec_id % 100 = 0"), rows).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 4000, 100))
    hits = 0
    for q, answer in found.items():
        assert len(answer) == 10 and answer == sorted(answer, key=lambda a: (a[1], a[0])) and q not in dict(answer)
        for i, d in answer:
            assert abs(d - np.linalg.norm(x[i].astype(np.float64) - x[q])) < 1e-9
        hits += len(dict(answer).keys() & dict(exact(x, ids, q, 10)).keys())
    assert hits >= 0.9 * 400


def test_nearest_finds_neighbours_in_sparse_and_dense_groups(spark):
    rng = np.random.default_rng(4)
    dense = rng.standard_normal((6, 32))[rng.integers(0, 6, 3000)] + 0.1 * rng.standard_normal((3000, 32))
    sparse = rng.standard_normal((4, 32))[rng.integers(0, 4, 1600)] * 0.3 + np.repeat([0.2, 0.3], 800)[:, None] * rng.standard_normal((1600, 32))
    x = np.concatenate([dense, sparse]).astype(np.float32)
    ids = np.arange(len(x))
    rows = spark.createDataFrame([(i, x[i].tolist(), 0) for i in range(len(x))], SCHEMA).repartition(4)
    found = {}
    for r in nearest(rows.where("vec_id % 20 = 0"), rows).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    for group in (range(0, 3000, 20), range(3000, 3800, 20), range(3800, 4600, 20)):
        assert sum(len(found[q] & dict(exact(x, ids, q, 10)).keys()) for q in group) >= 0.9 * 10 * len(group)


def test_nearest_of_small_tables_is_complete_with_ties_to_the_smaller_id(spark):
    rows = [(i, [float(i % 3), 1.0], 0) for i in range(7)]
    table = spark.createDataFrame(rows + rows[:2], SCHEMA)
    got = [(r["rank"], r["vec_id"], r["score"]) for r in nearest(table.where("vec_id = 0"), table).orderBy("rank").collect()]
    assert got == [(1, 3, 0.0), (2, 6, 0.0), (3, 1, 1.0), (4, 4, 1.0), (5, 2, 2.0), (6, 5, 2.0)]
    empty = spark.createDataFrame([], SCHEMA)
    assert nearest(empty, empty).collect() == [] and link_vectors(empty).collect() == []
