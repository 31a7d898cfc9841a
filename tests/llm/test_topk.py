import numpy as np

from tessera.llm.topk import quantised, top_k


def brute(vectors, queries, k):
    out = []
    for q in queries:
        found = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:k]
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(found)]
    return sorted(out)


def test_matches_brute_force_with_ties_and_bad_rows(spark):
    draw = np.random.default_rng(4)
    vectors = {i: v.tolist() for i, v in enumerate(draw.normal(0, 1, (400, 8)))}
    vectors |= {i: [0.5] * 8 for i in range(400, 600)} | {600: [9.0] * 3, 601: [], 602: [0.0] * 8}
    bad = [(700, None), (701, [None, 1.0]), (702, [float("nan")]), (720, [float("inf")])]
    table = spark.createDataFrame([*vectors.items(), *bad], "vec_id long, e array<double>").select("vec_id", quantised("e").alias("vector"))
    whole = {i: [int(np.floor(64 * x)) for x in v] for i, v in vectors.items()}
    for sizes in ({}, {"annulus": 16, "query_block": 7, "annuli_per_task": 3, "pivots": 5}):
        got = top_k(table, table.where("vec_id % 20 = 0"), 20, **sizes).collect()
        assert sorted(map(tuple, got)) == brute(whole, [i for i in whole if i % 20 == 0], 20)


def test_few_rows(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, vector array<double>")
    assert [tuple(r) for r in top_k(table, table.where("vec_id = 0"), 5).collect()] == [(0, 1, 1, 2.0)]
    assert top_k(table.limit(0), table.limit(0), 5).count() == 0
