"""Nearest vectors against scoring every pair."""

import math

import numpy as np

from reviewlens.llm.threshold_search import nearest_by_inner_product, nearest_embeddings


def by_rule(vectors, k):
    out = []
    for q, v in vectors.items():
        if q % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in vectors.items() if i != q)
            out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def test_matches_all_pairs_with_ties_and_odd_rows(spark, frame, scratch_dir):
    rnd = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rnd.normal(size=6).round(1)], 0) for i in range(300)]
    rows += [(400 + i, [0.5] * 6, 1) for i in range(20)] + [(450, None, 1), (500, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1),
                                                           (550, [math.nan] * 6, 1), (600, [math.inf] * 6, 1)]
    frame(rows, "vec_id long, embedding array<float>, block int").write.parquet(f"{scratch_dir}/embeddings.parquet")
    got = sorted(map(tuple, nearest_embeddings(spark, scratch_dir).collect()))
    usable = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v, _ in rows
              if v and all(x is not None and math.isfinite(x) for x in v)}
    assert got == by_rule(usable, 5)


def test_few_candidates_and_empty_table(frame):
    vectors = frame([(0, [1, 2]), (1, [-3, 4]), (None, [1, 1])], "vec_id long, vector array<long>")
    got = nearest_by_inner_product(vectors, vectors.where("vec_id = 0")).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 5)]
    assert nearest_by_inner_product(vectors.limit(0), vectors.limit(0)).count() == 0


def test_many_ties_and_vectors_of_unequal_length(frame):
    rows = [(i, [1, 2]) for i in range(60)] + [(60, [1]), (61, [1, 2, 5]), (62, []), (63, [1, None, 7])]
    vectors = frame(rows, "vec_id long, vector array<long>")
    got = sorted(map(tuple, nearest_by_inner_product(vectors, vectors.where("vec_id in (0, 61)"), k=3).collect()))
    assert got == [(0, 1, 1, 5), (0, 2, 2, 5), (0, 3, 3, 5), (61, 1, 63, 36), (61, 2, 0, 5), (61, 3, 1, 5)]
