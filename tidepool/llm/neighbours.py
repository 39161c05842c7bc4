"""Nearest neighbours by inner product, from navigable small-world graphs.

Vectors are dealt to shards of bounded size, and each shard gets a graph of
several layers: every node is in the lowest, and each layer above has about
one in sixteen nodes of the one below.  A search walks from the top layer
down, always towards the query, so it sees a small part of the shard.
Links are kept as flat arrays of node numbers.  A query goes to every shard,
and the shards' best rows are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tidepool.llm.tiles import each_run, piece_of, pieces, tiles
from tidepool.llm.vectors import matrix, one_per_id
from tidepool.llm.workspace import Workspace

#: Vectors of a shard, and queries that search it in one task.
SHARD, QUERIES = 16_384, 8_192
#: Links of a node in its upper layers; the lowest has twice as many.
LINKS = 16
#: Nodes that a search keeps in view while it builds the graph, and later.
BUILD_WIDTH, SEARCH_WIDTH = 64, 192
#: Nodes that a search leaves from at once, and searches that run side by side.
STEP, SIDE = 4, 256

NOTHING = np.iinfo(np.int64).max


def _keys(scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Score and node in one number: the highest score sorts first.  The
    lowest bit is free; it marks nodes that a search has left from."""
    bits = scores.astype(np.float32).view(np.int32)
    rising = (bits ^ ((bits >> 31) & np.int32(0x7FFFFFFF))).astype(np.int64)
    return (-rising << 32) | (nodes.astype(np.int64) << 1)


def _nodes(keys: np.ndarray) -> np.ndarray:
    """Nodes of keys, -1 where there is none."""
    return np.where(keys == NOTHING, -1, (keys & 0xFFFFFFFF) >> 1)


def walk(x: np.ndarray, links: np.ndarray, queries: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` nodes nearest to each query that a walk along ``links``
    from its row of ``starts`` finds, nearest first, padded with -1."""
    found = np.full((len(queries), width), -1, np.int64)
    for at in range(0, len(queries), SIDE):
        found[at:at + SIDE] = _walk(x, links, queries[at:at + SIDE], starts[at:at + SIDE], width)
    return found


def _walk(x: np.ndarray, links: np.ndarray, queries: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    n, each = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((n, len(links) + 1), bool)  # the last column stands for "no node"
    seen[:, -1] = True
    view = np.full((n, width), NOTHING)

    def look(rows: np.ndarray, nodes: np.ndarray) -> None:
        new = ~seen[each[rows], nodes]
        seen[each[rows], nodes] = True
        scores = np.matmul(x[nodes], queries[rows][:, :, None])[:, :, 0]
        both = np.concatenate([view[rows], np.where(new, _keys(scores, nodes), NOTHING)], axis=1)
        both.sort(axis=1)
        both[:, 1:][both[:, 1:] == both[:, :-1]] = NOTHING  # reached twice in one step
        view[rows] = both[:, :width]

    rows = np.arange(n)
    look(rows, starts)
    while True:
        fresh = (view[rows] & 1 == 0)
        going = fresh.any(axis=1)
        rows, fresh = rows[going], fresh[going]
        if not len(rows):
            return _nodes(view & ~np.int64(1) | (view == NOTHING))
        fresh &= np.cumsum(fresh, axis=1) <= STEP
        left = np.where(fresh, _nodes(view[rows]), -1)
        view[rows] |= fresh
        left = -np.sort(-left, axis=1)[:, :STEP]
        look(rows, np.where(left[:, :, None] < 0, -1, links[left]).reshape(len(rows), -1))


def spread(x: np.ndarray, nodes: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """Pick ``most`` links for each node from its row of ``near``.

    Nodes come nearest first; one that lies closer to a picked one than to
    the node itself waits, so links point in all directions.  Places left
    over go to the nearest ones that waited.
    """
    out = np.full((len(nodes), most), -1, np.int64)
    for at in range(0, len(nodes), 512):
        own = x[nodes[at:at + 512]]
        keys = np.where(near[at:at + 512] < 0, NOTHING, _keys(
            np.matmul(x[near[at:at + 512]], own[:, :, None])[:, :, 0], near[at:at + 512]))
        keys.sort(axis=1)
        others = _nodes(keys)
        there = x[others]
        towards = np.matmul(there, own[:, :, None])[:, :, 0]
        between = np.matmul(there, there.transpose(0, 2, 1))
        picked = np.zeros(others.shape, bool)
        for i in range(others.shape[1]):
            picked[:, i] = (others[:, i] >= 0) & ~(picked & (between[:, i] > towards[:, i, None])).any(axis=1)
        rank = np.where(picked, 0, np.where(others < 0, 2, 1))
        chosen = np.argsort(rank, axis=1, kind="stable")[:, :most]
        out[at:at + 512, :chosen.shape[1]] = np.take_along_axis(others, chosen, 1)
    return out


def _nearest(x: np.ndarray, first: int, last: int, most: int) -> np.ndarray:
    """For nodes first..last, the nearest of the same range."""
    found = np.full((last - first, most), -1, np.int64)
    for at in range(first, last, 1024):
        stop = min(at + 1024, last)
        scores = x[at:stop] @ x[first:last].T
        scores[np.arange(stop - at), np.arange(at, stop) - first] = -np.inf
        count = min(most, last - first - 1)
        found[at - first:stop - first, :count] = np.argpartition(-scores, count - 1, axis=1)[:, :count] + first if count else -1
    return found


def build_layer(x: np.ndarray, placed: int, starts: np.ndarray, most: int, width: int) -> np.ndarray:
    """Link the nodes ``x``; searches for node i start at ``starts[i]``.

    The first ``placed`` nodes are compared with each other; the others are
    added in batches, each node linked to the nearest ones placed before it
    and of its batch, and these back to it.
    """
    links = np.full((len(x), most), -1, np.int64)
    links[:placed] = spread(x, np.arange(placed), _nearest(x, 0, placed, min(2 * most, width)), most)
    while placed < len(x):
        stop = min(len(x), placed + min(1024, placed))
        new = np.arange(placed, stop)
        near = np.concatenate([walk(x, links[:placed], x[new], starts[new, None], width),
                               _nearest(x, placed, stop, LINKS)], axis=1)
        own = spread(x, new, near, most // 2)
        links[new, :own.shape[1]] = own
        # The way back, for nodes placed before and of the batch.
        source, target = np.repeat(new, own.shape[1]), own.ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.lexsort((-np.einsum("ij,ij->i", x[source], x[target]), target))
        source, target = source[order], target[order]
        begins = np.flatnonzero(np.append(True, target[1:] != target[:-1]))
        counts = np.diff(np.append(begins, len(target)))
        rank = np.arange(len(target)) - np.repeat(begins, counts)
        back = np.full((len(begins), most), -1, np.int64)
        row = np.repeat(np.arange(len(begins)), counts)
        back[row[rank < most], rank[rank < most]] = source[rank < most]
        heads = target[begins]
        back[(back[:, :, None] == links[heads][:, None, :]).any(axis=2)] = -1
        full = np.concatenate([links[heads], back], axis=1)
        over = (full >= 0).sum(axis=1) > most
        links[heads[~over]] = -np.sort(-full[~over], axis=1)[:, :most]
        links[heads[over]] = spread(x, heads[over], full[over], most)
        placed = stop
    return links


def levels(count: int) -> list[int]:
    """Nodes of each layer, lowest first."""
    sizes = [count]
    while sizes[-1] > LINKS * LINKS:
        sizes.append(sizes[-1] // LINKS)
    return sizes


def build(vectors: np.ndarray, width: int) -> list[np.ndarray]:
    """The links of each layer, lowest first.  A layer's nodes are the first
    rows of ``vectors``, which should be in random order.

    One more component makes all vectors equally long.  Then the nearest
    vector is that with the largest inner product, and a search with a zero
    in that place finds the largest inner products of the vectors as given.
    """
    square = (vectors * vectors).sum(axis=1)
    x = np.column_stack([vectors, np.sqrt(np.maximum(square.max() - square, 0))]) / np.sqrt(square.max())
    x = x.astype(np.float32)
    layers: list[np.ndarray] = []
    for count in reversed(levels(len(x))):
        above = len(layers[0]) if layers else 0
        starts = descend(x, layers, x[:count]) if layers else np.zeros(count, np.int64)
        layers.insert(0, build_layer(x[:count], above or min(count, 1024), starts, 2 * LINKS if count == len(x) else LINKS,
                                     width))
    return layers


def descend(x: np.ndarray, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """The nearest node that each query finds from the top layer down."""
    starts = np.zeros(len(queries), np.int64)
    for links in reversed(layers):
        starts = walk(x, links, queries, starts[:, None], STEP)[:, 0]
    return starts


def build_index(vectors: DataFrame, shard: int = SHARD, width: int = BUILD_WIDTH) -> DataFrame:
    """A searchable index: one row for each distinct vector of a shard.

    ``vectors`` has vec_id and embedding.  The index has ``part`` (the
    shard), ``size`` (the dimension; each has its own graph), ``node``,
    ``ids`` (every vec_id with this vector in this shard), ``embedding`` and
    ``links``: the node's links in the lowest layer, then those in the layers
    above that it is in, -1 where there are fewer.
    """
    work = Workspace(vectors.sparkSession, "neighbours")
    rows = work.keep(one_per_id(vectors).where(F.exists("embedding", lambda x: x != 0)), "vectors")
    kind, parts = dict(rows.dtypes)["embedding"], pieces(rows.count(), shard)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in each_run(batches, ["part", "size"]):
            x, ids = matrix(run.column("embedding")), run.column("vec_id").to_numpy()
            _, first, of = np.unique(x + 0.0, axis=0, return_index=True, return_inverse=True)
            # Nodes in the order of the hash of their smallest id, so at random.
            order = np.argsort(first)
            node = np.empty(len(order), np.int64)
            node[order] = np.arange(len(order))
            of = node[of.ravel()]
            layers = build(x[first[order]], width)
            members = np.lexsort((ids, of))
            flat = [np.concatenate([layer[i] for layer in layers if i < len(layer)]) for i in range(len(order))]
            yield from pa.table({
                "part": pa.array(np.full(len(order), run.column("part")[0].as_py()), pa.int32()),
                "size": pa.array(np.full(len(order), x.shape[1]), pa.int32()), "node": pa.array(np.arange(len(order))),
                "ids": pa.ListArray.from_arrays(np.append(0, np.cumsum(np.bincount(of))).astype(np.int32), ids[members]),
                "embedding": run.column("embedding").combine_chunks().take(pa.array(first[order])),
                "links": pa.ListArray.from_arrays(np.append(0, np.cumsum([len(f) for f in flat])).astype(np.int32),
                                                  np.concatenate(flat).astype(np.int32))}).to_batches(1024)

    dealt = rows.withColumn("part", piece_of("vec_id", parts, 17)).repartitionById(parts, "part") \
        .sortWithinPartitions("part", "size", F.xxhash64("vec_id", F.lit(19)), "vec_id")
    return work.keep(dealt.mapInArrow(
        link, f"part int, size int, node long, ids array<long>, embedding {kind}, links array<int>"), "index")


def read_layers(links: pa.ChunkedArray) -> list[np.ndarray]:
    """The layers of a graph from the flat links of its nodes."""
    links = links.combine_chunks()
    flat, sizes = links.flatten().to_numpy(), links.value_lengths().to_numpy()
    starts, layers, at = np.cumsum(sizes) - sizes, [], 0
    while at < sizes.max(initial=0):
        most = LINKS if at else 2 * LINKS
        count = int((sizes > at).sum())
        layers.append(flat[(starts[:count, None] + at) + np.arange(most)].astype(np.int64))
        at += most
    return layers


def search(index: DataFrame, queries: DataFrame, most: int = 20, width: int = SEARCH_WIDTH) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``most`` vectors of ``index``
    with the largest inner products with each query, as far as found.

    ``queries`` has vec_id and embedding; a query doesn't find its own
    vec_id.  Ranks start at 1, ties go to the smaller vec_id, and scores are
    computed in double precision from the vectors as given.  A wider search
    finds more and takes longer.  Vectors that are null, empty, zero, or hold
    a null or non-finite component take no part, vectors of different
    dimensions don't meet, and of rows that repeat a vec_id the smallest
    counts.  Other columns are ignored.
    """
    work = Workspace(index.sparkSession, "search")
    asked = work.keep(one_per_id(queries).where(F.exists("embedding", lambda x: x != 0)), "queries")
    parts = (index.agg(F.max("part")).first()[0] or 0) + 1
    blocks = pieces(asked.count(), QUERIES)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in each_run(batches, ["tile", "size"]):
            asks = run.column("asks").to_numpy()
            first = int(np.argmax(asks)) if asks.any() else 0
            if not 0 < first < len(asks):
                continue
            nodes, own = run.slice(0, first), run.slice(first)
            vectors, layers = matrix(nodes.column("embedding")), read_layers(nodes.column("links"))
            x = (vectors / np.abs(vectors).max()).astype(np.float32)
            ids = nodes.column("ids").combine_chunks()
            flat, counts = ids.flatten().to_numpy(), ids.value_lengths().to_numpy()
            begins = np.cumsum(counts) - counts
            names, wanted = own.column("vec_id").to_numpy(), matrix(own.column("embedding"))
            for at in range(0, len(names), SIDE):
                query = wanted[at:at + SIDE]
                towards = (query / np.abs(query).max(axis=1, keepdims=True)).astype(np.float32)
                near = walk(x, layers[0], towards, descend(x, layers[1:], towards)[:, None], max(width, most + 1))
                row, place = np.nonzero(near >= 0)
                node = near[row, place]
                score = (vectors[node] * query[row]).sum(axis=1)
                # Of equal vectors, no more than the smallest ids can count.
                copies = np.minimum(counts[node], most + 1)
                row, score = np.repeat(row, copies), np.repeat(score, copies)
                found = flat[np.repeat(begins[node] - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())]
                other = found != names[at + row]
                row, score, found = row[other], score[other], found[other]
                order = np.lexsort((found, -score, row))
                row, score, found = row[order], score[order], found[order]
                rank = np.arange(len(row)) - np.searchsorted(row, row)
                best = rank < most
                yield pa.record_batch({"query_id": names[at + row[best]], "vec_id": found[best], "score": score[best]})

    met = tiles(index, parts, asked.withColumn("block", piece_of("vec_id", blocks, 23)), blocks, ["size", "asks", "node"])
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return met.mapInArrow(find, "query_id long, vec_id long, score double").withColumn("rank", F.row_number().over(order)) \
        .where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")


def nearest(vectors: DataFrame, queries: Column, most: int = 20) -> DataFrame:
    """Index all ``vectors`` and search them for those that the condition
    ``queries`` picks; see :func:`search`."""
    return search(build_index(vectors), vectors.where(queries), most)
