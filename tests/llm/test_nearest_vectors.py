"""Nearest vectors, against comparing every query with every vector."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.llm import nearest_vectors as N


def brute_force(rows: list[tuple], k: int) -> dict[int, list[tuple]]:
    """The k nearest of every tenth vector, as (distance, id)."""
    fine = [(i, np.array(v, float)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and np.any(v)]
    found: dict[int, dict[int, float]] = {}
    for i, v in fine:
        for j, w in fine if i % 10 == 0 else ():
            if i != j and len(v) == len(w):
                own = found.setdefault(i, {})
                own[j] = min(own.get(j, np.inf), float(np.linalg.norm(v - w)))
    return {i: sorted((round(d, 9), j) for j, d in own.items())[:k] for i, own in found.items()}


def searched(spark, rows: list[tuple], k: int = 10) -> dict[int, list[tuple]]:
    table = spark.createDataFrame([(i, v, 7, "x") for i, v in rows], "vec_id long, embedding array<double>, rank int, V string").repartition(3)
    out: dict[int, list[tuple]] = {}
    for r in N.nearest_vectors(table, F.col("vec_id") % 10 == 0, k).orderBy("query_id", "rank").collect():
        assert r["rank"] == len(out.setdefault(r["query_id"], [])) + 1
        out[r["query_id"]].append((round(r["score"], 9), r["vec_id"]))
    return out


@pytest.fixture
def vectors() -> list[tuple]:
    """Two loose groups, copies beyond any limit, repeated ids, other lengths, and vectors that take no part."""
    rng = np.random.default_rng(5)
    some = np.concatenate([rng.normal(size=(200, 12)), rng.normal(size=(100, 12)) * 0.01 + 3]).tolist()
    odd = [None, [], [0.0] * 12, [float("nan")] + [1.0] * 11, [float("inf")] * 12, [None] + [1.0] * 11, [1e200] * 12, [-1e200] * 12, [1.0, 2.0], [1.0, 2.5], [-0.0] * 11 + [1.0], [0.0] * 11 + [1.0]]
    rows = list(enumerate([*some, *[some[0]] * 60, *odd], 1))
    return [*rows, rows[9], (rows[9][0], some[50]), (None, some[3]), (1000, [1.0, 2.0]), (1010, [5.0])]


def test_few_vectors_are_searched_exactly(spark, vectors):
    assert searched(spark, vectors) == brute_force(vectors, 10)
    assert searched(spark, vectors[:1]) == searched(spark, []) == {}
    assert searched(spark, vectors[9:12]) == brute_force(vectors[9:12], 10)


def test_recall_with_many_small_groups(spark, vectors, monkeypatch):
    for name, value in (("RANGE_ROWS", 10), ("BLOCK_ROWS", 3)):
        monkeypatch.setattr(N, name, value)
    want, got = brute_force(vectors, 10), searched(spark, vectors)
    hits = sum(len({j for _, j in want[i]} & {j for _, j in got.get(i, [])}) for i in want)
    assert hits >= 0.9 * sum(map(len, want.values()))
    assert all(pair in own or pair[0] > own[-1][0] for i, own in want.items() for pair in got[i])


def test_hilbert_keys_walk_through_the_grid():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = N.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()
