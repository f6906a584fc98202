import numpy as np
from pyspark.sql import functions as F

from strata.llm import neighbours

SCHEMA = "vec_id bigint, embedding array<float>, item int, vector int, curve int"


def table(spark, rows):
    return spark.createDataFrame([(i, v, 0, 0, 0) for i, v in rows], SCHEMA)


def plain(rows, query, most):
    usable = {i: np.array(v, np.float32).astype(float) for i, v in rows
              if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    if query not in usable:
        return []
    scores = [(-float((usable[query] * v).sum()), i) for i, v in usable.items() if i != query]
    return [(i, -s) for s, i in sorted(scores)[:most]]


def test_hilbert_keys_visit_every_cell_in_steps_of_one():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = neighbours.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_most_true_neighbours_are_found(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "STRETCH", 200)
    draw = np.random.default_rng(0)
    centres = draw.normal(size=(60, 24))
    vectors = centres[draw.integers(0, 60, 6000)] + 0.4 * draw.normal(size=(6000, 24))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    found = {}
    for r in neighbours.nearest_neighbours(table(spark, rows), F.col("vec_id") % 50 == 0, 10).collect():
        found.setdefault(r.query_id, {})[r.id] = r.score
    assert len(found) == 120 and all(len(f) == 10 for f in found.values())
    every = np.array([v for _, v in rows], np.float32).astype(float)
    hits = 0
    for query, near in found.items():
        scores = every @ every[query]
        scores[query] = -np.inf
        assert all(abs(scores[i] - s) < 1e-9 for i, s in near.items())
        hits += len(set(np.argsort(-scores)[:10]) & set(near))
    assert hits / 1200 >= 0.9


def test_a_large_group_of_near_copies_is_cut_into_stretches(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "STRETCH", 200)
    sizes, window = [], neighbours._window

    def measured(ordered, probes, most):
        sizes.extend(r["count"] for r in ordered.groupBy("stretch").count().collect())
        return window(ordered, probes, most)

    monkeypatch.setattr(neighbours, "_window", measured)
    draw = np.random.default_rng(1)
    vectors = np.concatenate([draw.normal(size=24) * (1 + 1e-5 * draw.normal(size=(2000, 24))), draw.normal(size=(2000, 24))])
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    got = neighbours.nearest_neighbours(table(spark, rows), F.col("vec_id") % 100 == 0, 10).collect()
    assert max(sizes) <= 4 * 200
    every, hits = vectors.astype(float), 0
    for query in range(0, 4000, 100):
        scores = every @ every[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:10]) & {r.id for r in got if r.query_id == query})
    assert hits / 400 >= 0.9


def test_odd_vectors_ties_and_repeated_rows(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.5, 2.0]), (3, None), (4, [0.0, 0.0]), (5, [1.0, None]),
            (6, [float("nan"), 1.0]), (7, [float("inf"), 1.0]), (8, []), (None, [1.0, 1.0]), (9, [-1.0, 0.25]), (10, [1.0, 0.0])]
    got = neighbours.nearest_neighbours(table(spark, rows), F.lit(True), 3).orderBy("query_id", "rank").collect()
    for query in range(11):
        assert [(r.id, r.score) for r in got if r.query_id == query] == plain(rows, query, 3)


def test_an_empty_table_gives_no_rows(spark):
    assert neighbours.nearest_neighbours(table(spark, []), F.lit(True)).collect() == []
    assert neighbours.nearest_neighbours(table(spark, [(1, None)]), F.lit(True)).collect() == []
