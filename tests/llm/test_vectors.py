"""Nearest neighbours and hard negatives against plain versions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute
from tidepool.llm import negatives, neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, size int, part int, row int, score double"


def vectors(rng, count, dimension=24, groups=12):
    """Made-up vectors: groups of near and equal ones, of different lengths."""
    centers = rng.normal(size=(groups, dimension))
    noise = rng.choice([0.0, 0.05, 0.4, 1.0], count)[:, None]
    return (centers[rng.integers(0, groups, count)] + noise * rng.normal(size=(count, dimension))) * rng.uniform(0.5, 2, (count, 1))


def table(spark, rows):
    return spark.createDataFrame([(*r, 9, 9, 9, 9.0) for r in rows], SCHEMA)


ODD = [(9000, None, 1), (9010, [], 1), (9020, [0.0] * 24, 1), (9030, [None] + [1.0] * 23, 1), (9040, [float("nan")] * 24, 1),
       (9050, [float("inf")] * 24, 1), (9060, [1.0, 2.0], 1), (9070, [2.0, 4.0], 2), (9080, [3.0, 1.0], 1), (9090, [1.0] * 24, None)]


@pytest.fixture(scope="module")
def rows():
    found = vectors(np.random.default_rng(2), 1500)
    rows = [(i, [float(x) for x in np.float32(v)], i % 7 % 3) for i, v in enumerate(found)]
    return rows + [(2000 + i, rows[5][1], i % 2) for i in range(60)] + ODD


def test_nearest_finds_the_true_neighbours(spark, rows):
    df = table(spark, rows + rows[:50])  # repeated rows count once
    index = neighbours.build_index(df, shard=400)
    assert index.select("part").distinct().count() == 4
    got = neighbours.search(index, df.where("vec_id % 10 = 0"), 20).collect()
    want = brute.nearest([r[:2] for r in rows], [r[0] for r in rows if r[0] % 10 == 0], 20)
    exact = {r[0]: np.array(r[1], float) for r in brute.usable(rows)}
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert r.score == pytest.approx((exact[r.query_id] * exact[r.vec_id]).sum(), abs=1e-12)
        assert r.rank == len(found[r.query_id])
    assert found.keys() == want.keys()
    assert all(len(found[q]) == len(want[q]) for q in want)
    assert np.mean([len(set(found[q]) & set(want[q])) / max(1, len(want[q])) for q in want]) > 0.98
    assert found[9060] == want[9060] == [9070, 9080]


def test_copies_of_a_vector_rank_by_id(spark):
    rows = [(i, [1.0, 2.0] if i % 3 else [float(i), 1.0], 0) for i in range(300, 0, -1)]
    got = neighbours.nearest(table(spark, rows), F.col("vec_id") == 4, 5).orderBy("rank").collect()
    assert [r.vec_id for r in got] == brute.nearest([r[:2] for r in rows], [4], 5)[4]
    own = neighbours.nearest(table(spark, [r for r in rows if r[0] % 3]), F.col("vec_id") == 1, 5).orderBy("rank").collect()
    assert [r.vec_id for r in own] == [2, 4, 5, 7, 8]


def test_graph_links_reach_every_group(spark):
    """Thousands of near copies don't cut the rest of the graph off."""
    rng = np.random.default_rng(4)
    center = rng.normal(size=32)
    x = np.concatenate([center + 0.001 * rng.normal(size=(3000, 32)), rng.normal(size=(1500, 32))])[rng.permutation(4500)]
    layers = neighbours.build(x, 64)
    x = x.astype(np.float32)
    queries = x[::40]
    found = neighbours.walk(x, layers[0], queries, neighbours.descend(x, layers[1:], queries)[:, None], 128)[:, :10]
    true = np.argsort(-(queries @ x.T), axis=1)[:, :10]
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(found, true)]) > 0.9


def test_hard_negatives_match_all_pairs(spark, rows, monkeypatch):
    monkeypatch.setattr(negatives, "CANDIDATES", 300)
    monkeypatch.setattr(negatives, "ANCHORS", 40)
    got = [tuple(r) for r in negatives.mine(table(spark, rows + rows[:50]), F.col("vec_id") % 10 == 0).collect()]
    want = brute.hard_negatives(rows, [r[0] for r in rows if r[0] % 10 == 0])
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 500


def test_hard_negatives_of_large_numbers_are_exact(spark):
    rng = np.random.default_rng(6)
    rows = [(i, [float(np.float32(x)) for x in v], i % 2) for i, v in enumerate(rng.uniform(0, 2 ** 19, (80, 4)))]
    got = negatives.mine(table(spark, rows), F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in got.collect()} == brute.hard_negatives(rows, range(0, 80, 10))


def test_bounds_hold_and_spare_far_candidates():
    """Scores stay within their bounds, and a tight tree scores few rows."""
    rng = np.random.default_rng(8)
    x = np.floor(256 * (np.repeat(rng.normal(size=(20, 16)), 30, axis=0) + 0.01 * rng.normal(size=(600, 16))))
    anchors = x[::5]
    order, parent, edge = negatives.spanning_tree(anchors)
    assert sorted(order) == list(range(len(anchors))) and (parent[order[0]], edge[order[0]]) == (-1, 0)
    branches, bounds, narrow = np.bincount(parent[parent >= 0], minlength=len(anchors)), negatives.Bounds(x), 0
    for i in order:
        bounds.enter(i, parent[i], edge[i], branches[i], anchors[i])
        scores = x @ anchors[i]
        assert (bounds.low <= scores).all() and (scores <= bounds.high).all()
        narrow += (bounds.high >= np.partition(bounds.low, -5)[-5]).sum()
        bounds.score(np.flatnonzero(bounds.high - bounds.low > 20_000))
    assert not bounds.open and narrow < len(anchors) * len(x) / 4


def test_empty_tables(spark):
    none = table(spark, [])
    assert neighbours.nearest(none, F.lit(True)).count() == 0
    assert negatives.mine(none, F.lit(True)).count() == 0
    assert neighbours.nearest(table(spark, ODD[:6]), F.lit(True)).count() == 0
    assert negatives.mine(table(spark, ODD[:2]), F.lit(True)).count() == 0
