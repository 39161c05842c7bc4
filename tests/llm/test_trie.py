"""The trie of conversations against a plain version."""

import random

import numpy as np
import pytest

from tests.llm import brute
from tidepool.llm import trie

SCHEMA = "conv_id long, turn int, role string, text string, depth int, length int, place int, key string"


def table(spark, rows):
    """With columns whose names the operator uses inside."""
    return spark.createDataFrame([(*r, 1, 1, 1, "x") for r in rows], SCHEMA)


def plain(rows, others=()):
    convs = {c: [] for c in others}
    for c, turn, role, text in sorted(rows, key=lambda r: (r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if c is not None:
            convs.setdefault(c, []).append((role or "", text or ""))
    return convs


@pytest.fixture(scope="module")
def rows():
    """Made-up chats of few different turns, many of them alike, and odd ones."""
    rng = random.Random(3)
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", rng.choice(["yes", "no", "éß \U0001f600"]))
            for c in range(-5, 400) for t in range(rng.choice([1, 2, 3, 6]))]
    rows += [(c, t, "user", "the same") for c in range(1000, 1600) for t in range(3)]
    rows += [(2000, None, "user", "first"), (2000, 0, None, None), (2000, 0, "user", "b"), (2000, 0, "user", "a"),
             (2001, 7, "user", "twice"), (2001, 7, "user", "twice"), (None, 0, "user", "nobody"), (2002, 1, "", "x" * 300_000)]
    return rows


@pytest.mark.parametrize("task_rows", [40, 1 << 16])
def test_trie_matches_plain_version(spark, rows, task_rows):
    others = [0, 5, 9000, 9001]
    ids = spark.createDataFrame([(c,) for c in [*others, None]], "conv_id int")
    got = [tuple(r) for r in trie.prefix_trie(table(spark, rows), ids, task_rows).collect()]
    assert len(got) == len(set(got)) and set(got) == brute.trie(plain(rows, others))


def test_long_conversations_are_joined_over_slices(spark):
    """One conversation is much longer than a slice; another leaves it late."""
    rows = [(1, t, "user", str(t % 7)) for t in range(2500)] + [(2, t, "user", str(t % 7) if t < 2300 else "new") for t in range(2400)]
    got = {(r.conv_id, r.depth): r for r in trie.prefix_trie(table(spark, rows), task_rows=1500).collect()}
    assert len(got) == 2500 + 100 + 1
    assert got[1, 0].n_leaves == got[1, 2300].n_leaves == 2 and got[1, 2301].n_leaves == 1 == got[2, 2301].n_leaves
    assert got[1, 0].saved_tokens == 2300 and got[1, 2000].saved_tokens == 301
    assert (got[2, 2301].parent_conv_id, got[2, 2400].ends_sha256) == (1, brute.sha("2"))


def test_no_conversations(spark):
    assert trie.prefix_trie(table(spark, [])).count() == 0
    assert trie.prefix_trie(table(spark, [(None, 1, "user", "nobody")])).count() == 0


@pytest.mark.parametrize("reach", [1, 3, 50])
def test_centroids_sum_every_subtree(reach):
    rng = np.random.default_rng(reach)
    parent = np.array([-1 if i % 211 == 0 else rng.integers(max(i - i % 211, i - reach), i) for i in range(900)])
    depth, weight, values = np.zeros(900, int), rng.integers(1, 9, 900), rng.integers(-5, 9, (900, 2))
    want = values.copy()
    for i in range(900):
        depth[i] = 0 if parent[i] < 0 else depth[parent[i]] + 1
    for i in range(899, 0, -1):
        if parent[i] >= 0:
            weight[parent[i]] += weight[i]
            want[parent[i]] += want[i]
    walk = trie._walk(parent)
    assert (trie.subtree_totals(depth[walk], weight[walk], values[walk]) == want[walk]).all()
