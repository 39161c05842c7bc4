"""Hard negatives: rows of another label that score nearly as high as a
positive.

The anchors of a block are joined by a spanning tree of short edges.  A
candidate's score at an anchor can't differ from its score at the anchor's
parent by more than the length of the edge times the candidate's norm, so
the tree carries bounds from anchor to anchor, and only candidates whose
bounds reach into the wanted window are scored again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tidepool.llm.tiles import each_run, piece_of, pieces, tiles
from tidepool.llm.vectors import matrix, one_per_id
from tidepool.llm.workspace import Workspace

#: Candidates and anchors that meet in one tile.
CANDIDATES, ANCHORS = 16_384, 4_096


def whole_numbers(column: pa.ChunkedArray, scale: int) -> np.ndarray:
    """Vectors as rows of whole numbers, ``floor(scale * x)``.

    Components are held within a range that keeps five times any inner
    product within 64 bits.  The narrowest type that is exact is chosen.
    """
    x = matrix(column)
    most = float(int((2.0 ** 60 / x.shape[1]) ** 0.5))
    with np.errstate(over="ignore"):
        x = np.clip(np.floor(x * scale), -most, most)
    largest = float((x * x).sum(axis=1).max(initial=0))
    return x.astype(np.float32 if largest < 2 ** 24 else np.float64 if largest < 2 ** 53 else np.int64)


def norms(x: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", x, x, dtype=np.float64))


def products(x: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Exact inner products: both sides have a type that can hold them."""
    kind = np.promote_types(x.dtype, anchor.dtype) if x.dtype != np.int64 and anchor.dtype != np.int64 else np.int64
    return (x.astype(kind, copy=False) @ anchor.astype(kind, copy=False)).astype(np.int64)


def spanning_tree(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A minimum spanning tree of the rows of ``x`` under Euclidean distance.

    Returns the rows in the order of a walk from the root, and for each row
    of ``x`` its parent (-1 for the root) and the length of that edge.  The
    walk enters the largest branch last, so it has few open ones at a time.
    """
    n = len(x)
    points = x.astype(np.float64)
    square = (points * points).sum(axis=1)
    parent, edge = np.full(n, -1), np.full(n, np.inf)
    open_, joined, at = np.ones(n, bool), [0], 0
    open_[0], edge[0] = False, 0.0
    for _ in range(n - 1):
        away = np.sqrt(np.maximum(square + square[at] - 2 * (points @ points[at]), 0))
        closer = open_ & (away < edge)
        edge[closer], parent[closer] = away[closer], at
        at = int(np.argmin(np.where(open_, edge, np.inf)))
        open_[at] = False
        joined.append(at)
    size = np.ones(n, np.int64)
    branches: list[list[int]] = [[] for _ in range(n)]
    for i in reversed(joined[1:]):
        size[parent[i]] += size[i]
        branches[parent[i]].append(i)
    walk, todo = [], [0]
    while todo:
        i = todo.pop()
        walk.append(i)
        todo += sorted(branches[i], key=lambda b: -size[b])
    lengths = np.append(0.0, np.sqrt(((points[1:] - points[parent[1:]]) ** 2).sum(axis=1)))
    return np.array(walk), parent, lengths


class Bounds:
    """Lowest and highest possible scores of candidates, anchor by anchor."""

    def __init__(self, candidates: np.ndarray):
        self.x, self.norms = candidates, norms(candidates)
        self.open: dict[int, tuple[np.ndarray, np.ndarray, int]] = {}

    def enter(self, place: int, parent: int, edge: float, branches: int, anchor: np.ndarray) -> None:
        """Go to the anchor at ``place``, whose parent was entered before."""
        # A little wider than the bound, for rounding.
        reach = self.norms * (edge * (1 + 1e-9) + 1e-9 * float(norms(anchor[None])[0]))
        if parent < 0:
            low = high = products(self.x, anchor).astype(np.float64)
        else:
            low, high, left = self.open.pop(parent)
            if left > 1:
                self.open[parent] = low, high, left - 1
        self.low, self.high = low - reach, high + reach
        if branches:
            self.open[place] = self.low, self.high, branches
        self.anchor = anchor

    def score(self, at: np.ndarray) -> np.ndarray:
        """Exact scores of the candidates ``at``; they tighten the bounds."""
        exact = products(self.x[at], self.anchor)
        self.low[at] = self.high[at] = exact
        return exact


def best(scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores, ties by smaller id."""
    if len(scores) > 4 * most:
        least = np.partition(scores, len(scores) - most)[len(scores) - most]
        near = np.flatnonzero(scores >= least)
        return near[np.lexsort((ids[near], -scores[near]))[:most]]
    return np.lexsort((ids, -scores))[:most]


def _ranked(found: DataFrame, keys: list[str], score: str, ident: str, most: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), ident)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
         scale: int = 256) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    ``vectors`` has vec_id, embedding and label; ``anchors`` is a condition
    on vec_id or label that picks the anchors.  A score is the inner product
    of two vectors in whole numbers, ``floor(scale * x)``, so it is exact.
    An anchor's positives are the ``positives`` other rows of its label with
    the highest scores.  A positive's negatives are the ``negatives`` rows of
    other labels with the highest scores between ``percent`` % of the
    positive's score and that score itself.  Ties go to the smaller vec_id.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; a positive without negatives has no row.

    Rows with a null vec_id or label, or a vector that is null, empty, or
    holds a null or non-finite component, take no part.  Of rows that repeat
    a vec_id the smallest by label and vector counts.  Vectors of different
    dimensions don't meet.  Components beyond about ``2**30 / sqrt(dimension)``
    count as that.  Other columns are ignored.
    """
    work = Workspace(vectors.sparkSession, "negatives")
    rows = work.keep(one_per_id(vectors, "label"), "rows")
    kind = dict(rows.dtypes)
    parts = pieces(rows.count(), CANDIDATES)
    chosen = rows.where(F.coalesce(anchors, F.lit(False)))
    blocks = pieces(chosen.count(), ANCHORS)

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Order the anchors of each block along a spanning tree."""
        for run in each_run(batches, ["block", "size"]):
            run = run.combine_chunks()
            walk, parent, edge = spanning_tree(whole_numbers(run.column("embedding"), scale))
            place = np.empty(len(walk), np.int64)
            place[walk] = np.arange(len(walk))
            branches = np.bincount(parent[parent >= 0], minlength=len(walk))
            for c, values in (("place", place), ("parent", np.where(parent < 0, -1, place[parent])), ("edge", edge),
                              ("branches", branches)):
                run = run.append_column(c, pa.array(values))
            yield from run.to_batches()

    trees = work.keep(
        chosen.withColumn("block", piece_of("vec_id", blocks, 11)).repartition("block").sortWithinPartitions("block", "size")
        .mapInArrow(plant, f"vec_id long, label {kind['label']}, embedding {kind['embedding']}, size int, block int, "
                           "place long, parent long, edge double, branches long"), "trees")

    def search(batches: Iterator[pa.RecordBatch], window: bool) -> Iterator[pa.RecordBatch]:
        """Best positives of each anchor or, in a window, best negatives of
        each positive, among the candidates of a tile."""
        for run in each_run(batches, ["tile", "size"]):
            asks = run.column("asks").to_numpy()
            first = int(np.argmax(asks)) if asks.any() else 0
            if not 0 < first < len(asks):
                continue
            near, tree = run.slice(0, first), run.slice(first)
            ids, labels = near.column("vec_id").to_numpy(), near.column("label").combine_chunks()
            # Labels as numbers: any type will do.
            codes = pa.concat_arrays([labels, tree.column("label").combine_chunks()]).dictionary_encode().indices.to_numpy()
            own, asked = codes[:first], codes[first:]
            bounds = Bounds(whole_numbers(near.column("embedding"), scale))
            vectors = whole_numbers(tree.column("embedding"), scale)
            names = tree.column("vec_id").to_numpy()
            places, parents, edges, branches = (tree.column(c).to_numpy() for c in ("place", "parent", "edge", "branches"))
            goals = tree.column("positives").to_pylist() if window else [None] * len(names)
            out: list[tuple] = []
            for i in range(len(names)):
                bounds.enter(int(places[i]), int(parents[i]), float(edges[i]), int(branches[i]), vectors[i])
                if window:
                    _negatives(bounds, ids, own != asked[i], int(names[i]), goals[i] or [], out)
                else:
                    at = np.flatnonzero((own == asked[i]) & (ids != names[i]))
                    if len(at) > positives:
                        # The best ones reach at least as high as the lowest bounds of as many others.
                        low = bounds.low[at]
                        at = at[bounds.high[at] >= np.partition(low, len(low) - positives)[len(low) - positives]]
                    scores = bounds.score(at)
                    out += [(int(names[i]), int(ids[at[j]]), int(scores[j])) for j in best(scores, ids[at], positives)]
            if out:
                columns = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
                yield pa.record_batch({c: pa.array(v, pa.int64()) for c, v in zip(columns, zip(*out))})

    def _negatives(bounds: Bounds, ids: np.ndarray, others: np.ndarray, anchor: int, goals: list, out: list) -> None:
        windows = [(g["positive_id"], g["positive_score"], -(-percent * g["positive_score"] // 100)) for g in goals]
        windows = [w for w in windows if w[2] <= w[1]]
        if not windows:
            return
        at = np.flatnonzero(others & (bounds.low <= max(w[1] for w in windows)) & (bounds.high >= min(w[2] for w in windows)))
        scores = bounds.score(at)
        for positive, top, bottom in windows:
            inside = np.flatnonzero((scores <= top) & (scores >= bottom))
            out += [(anchor, positive, top, int(ids[at[inside[j]]]), int(scores[inside[j]]))
                    for j in best(scores[inside], ids[at[inside]], negatives)]

    candidates = rows.withColumn("part", piece_of("vec_id", parts, 13))
    order = ["size", "asks", "place"]
    pairs = "anchor_id long, positive_id long, positive_score long"
    found = tiles(candidates, parts, trees, blocks, order).mapInArrow(lambda b: search(b, False), pairs)
    goals = work.keep(_ranked(found, ["anchor_id"], "positive_score", "positive_id", positives).groupBy("anchor_id").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), "positives")
    wanted = trees.join(goals, trees["vec_id"] == goals["anchor_id"], "left").drop("anchor_id")
    found = tiles(candidates, parts, wanted, blocks, order).mapInArrow(
        lambda b: search(b, True), f"{pairs}, negative_id long, negative_score long")
    return _ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
