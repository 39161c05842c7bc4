"""Near-duplicate vectors by Euclidean p-stable hashing.

Vectors are scaled to length one.  A hash is a random projection cut into
bins of equal width, so near vectors often share a bin; a bucket is the
combination of several hashes.  Several tables of such buckets make it very
likely that two close vectors meet in at least one, where their cosine is
computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidepool.llm.arrays import mixed, spanning_links, whole_runs
from tidepool.llm.blocks import in_blocks
from tidepool.llm.components import components
from tidepool.llm.workspace import Workspace

#: With these, vectors at a cosine of exactly 0.9 meet with a probability of
#: 99.6 %, and closer ones more often: at 0.95 with 99.999 %.
TABLES, HASHES, WIDTH = 24, 8, 2.0


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, in double precision."""
    v = vectors.astype(np.float64)
    v /= np.abs(v).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return v / np.sqrt((v * v).sum(axis=1, keepdims=True))


class Projections:
    """The hash functions for vectors of one dimension."""

    def __init__(self, dimension: int, tables: int, hashes: int, width: float):
        rng = np.random.default_rng([dimension, 7])
        self.axes = rng.normal(size=(dimension, tables * hashes))
        self.shift = rng.uniform(0, width, tables * hashes)
        self.shape, self.width = (-1, tables, hashes), width

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table."""
        bins = np.floor((vectors @ self.axes + self.shift) / self.width).astype(np.int64).reshape(self.shape)
        # Mixed first: a table's number must not cancel out against a bin's.
        key = np.broadcast_to(mixed(np.arange(self.shape[1], dtype=np.uint64) + np.uint64(self.axes.shape[0] << 16)),
                              bins.shape[:2])
        for i in range(self.shape[2]):
            key = mixed(key ^ bins[:, :, i].view(np.uint64))
        return key.view(np.int64)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def near_duplicates(vectors: DataFrame, least: float = 0.9, tables: int = TABLES, hashes: int = HASHES,
                    width: float = WIDTH) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    ``vectors`` has vec_id and embedding.  Vectors are linked if their
    cosine is at least ``least``; n_links counts the others linked directly,
    component_id is the smallest vec_id reachable by links, and ``kept``
    marks that one.  A vector that is null, empty, zero, or holds a null or
    non-finite component is linked to nothing, and vectors of different
    dimensions aren't linked.  Equal vectors are compared once for all.
    Other columns are ignored.
    """
    work = Workspace(vectors.sparkSession, "embeddings")
    fine = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) \
        & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding") \
        .withColumn("fine", F.coalesce(fine, F.lit(False)))
    classes = work.keep(rows.where("fine").groupBy("embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "classes")
    kind = dict(classes.dtypes)["embedding"]

    def projections(found: dict[int, Projections], dimension: int) -> Projections:
        if dimension not in found:
            found[dimension] = Projections(dimension, tables, hashes, width)
        return found[dimension]

    def deal(batches: Iterator[pa.RecordBatch], whole: bool) -> Iterator[pa.RecordBatch]:
        found: dict[int, Projections] = {}
        for batch in batches:
            sizes = batch.column("embedding").value_lengths().to_numpy()
            for size in np.unique(sizes):
                own = batch.take(pa.array(np.flatnonzero(sizes == size)))
                for start in range(0, own.num_rows, 1024):
                    part = own.slice(start, 1024)
                    keys = projections(found, int(size)).buckets(unit(_matrix(part.column("embedding"))))
                    for table in range(tables):
                        out = {"bucket": pa.array(keys[:, table])}
                        if whole:
                            out["table"] = pa.array(np.full(part.num_rows, table, np.int32))
                            out |= {c: part.column(c) for c in ("id", "copies", "embedding")}
                        yield pa.record_batch(out)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, Projections] = {}
        for runs in whole_runs(batches, ["bucket", "pair"]):
            runs = runs.combine_chunks()
            bucket, pair, mine, ids, copies = (runs.column(c).to_numpy() for c in ("bucket", "pair", "mine", "id", "copies"))
            edge = np.flatnonzero(np.append(True, (bucket[1:] != bucket[:-1]) | (pair[1:] != pair[:-1])))
            us, vs, ns = [], [], []
            for start, stop in zip(edge, np.append(edge[1:], len(ids))):
                if stop - start < 2:
                    continue
                x = unit(_matrix(runs.column("embedding").slice(start, stop - start).combine_chunks()))
                cross = len(np.unique(mine[start:stop])) > 1
                i, j = np.nonzero(np.triu(x @ x.T >= least, 1))
                if cross:
                    apart = mine[start + i] != mine[start + j]
                    i, j = i[apart], j[apart]
                if not len(i):
                    continue
                # A pair counts in the first table where it meets.
                keys = projections(found, x.shape[1]).buckets(x)
                table = runs.column("table")[int(start)].as_py()
                first = np.ones(len(i), bool)
                for t in range(table):
                    first &= keys[i, t] != keys[j, t]
                i, j = i[first], j[first]
                size = stop - start
                n = np.bincount(i, copies[start + j], size) + np.bincount(j, copies[start + i], size)
                u, v = spanning_links(ids[start + i], ids[start + j])
                us += [u, ids[start:stop][n > 0]]
                vs += [v, ids[start:stop][n > 0]]
                ns += [np.zeros(len(u), np.int64), n[n > 0].astype(np.int64)]
            if us:
                yield pa.record_batch({"u": np.concatenate(us), "v": np.concatenate(vs), "n": np.concatenate(ns)})

    members = classes.mapInArrow(lambda b: deal(b, True), f"bucket long, table int, id long, copies long, embedding {kind}")
    sizes = classes.mapInArrow(lambda b: deal(b, False), "bucket long")
    links = work.keep(in_blocks(work, members, sizes).mapInArrow(compare, "u long, v long, n long"), "links")
    joined = components(work, links.select("u", "v"))
    counted = links.groupBy(F.col("u").alias("id")).agg(F.sum("n").alias("n"))
    named = work.keep(classes.join(counted, "id", "left").join(joined, F.col("id") == F.col("node"), "left").select(
        "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")), "named")
    fine_rows = rows.where("fine").join(named, "embedding").select("vec_id", "n_links", "component_id")
    alone = rows.where("not fine").select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                          F.col("vec_id").alias("component_id"))
    return fine_rows.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
