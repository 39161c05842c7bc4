"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits; two documents are linked when few of
them differ.  Links are found without comparing all pairs: the number of set
bits in each segment turns a fingerprint into a vector of counts, and the
Manhattan distance of two such vectors never exceeds the number of differing
bits.  Segments have one bit, the narrowest and so the most selective.  A grid over the counts therefore brings together all
fingerprints that can be close; their bits are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from tidepool.llm.arrays import slices, spanning_links, whole_runs
from tidepool.llm.blocks import in_blocks
from tidepool.llm.components import components
from tidepool.llm.workspace import Workspace

#: Links that a task holds before it reduces them.
HELD_LINKS = 500_000


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text: a bit is set if more than half of the shingle
    hashes have it.  Shingles keep repeats; a text with fewer words is one
    shingle, a text without words has fingerprint zero."""
    words = text.lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, 42) for g in grams), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start:start + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fp`` (long) for every row of ``docs`` (doc_id, text)."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            fps = np.fromiter((fingerprint(t.as_py() or b"", shingle) for t in batch.column("text")),
                              np.uint64, batch.num_rows)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "fp": fps.view(np.int64)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")) \
        .mapInArrow(of, "doc_id long, fp long")


def _grid(fps: DataFrame) -> DataFrame:
    """``bucket, id``: the grid cells that a fingerprint looks in.

    If at most three bits differ, one half of the fingerprint differs in at
    most one.  Fingerprints meet if the counts of a half's 32 segments are
    equal or one count is higher by one.
    """
    halves = F.array(F.col("id").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("id", 32))
    step = [F.lit(1 << i).cast("long") for i in range(32)]
    higher = F.array(F.lit(0).cast("long"), *(F.when(F.col("half").bitwiseAND(s) == 0, s) for s in step))
    return (fps.select("id", F.posexplode(halves).alias("side", "half"))
            .select("id", "side", "half", F.explode(higher).alias("up")).where("up is not null")
            .select((F.col("side").cast("long") * F.lit(1 << 32) + F.col("half") + F.col("up")).alias("bucket"), "id"))


def close_fingerprints(work: Workspace, fps: DataFrame, bits: int = 3) -> DataFrame:
    """``u, v``: links between the distinct fingerprints of ``fps`` (id).

    Connects exactly what all pairs at ``bits`` (3 at most) or fewer
    differing bits connect, with few links for a dense group.
    """
    if not 0 <= bits <= 3:
        raise ValueError("the grid covers up to 3 differing bits")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in whole_runs(batches, ["bucket", "pair"]):
            bucket, pair, fp = (runs.column(c).to_numpy() for c in ("bucket", "pair", "id"))
            at, held, a, b = np.arange(len(fp)), 0, [], []
            for ahead in range(1, len(fp)):
                at = at[at + ahead < len(fp)]
                at = at[(bucket[at] == bucket[at + ahead]) & (pair[at] == pair[at + ahead])]
                if not len(at):
                    break
                near = at[np.bitwise_count((fp[at] ^ fp[at + ahead]).view(np.uint64)) <= bits]
                a.append(fp[near])
                b.append(fp[near + ahead])
                held += len(near)
                if held > HELD_LINKS:
                    u, v = spanning_links(np.concatenate(a), np.concatenate(b))
                    a, b, held = [u], [v], len(u)
            if held:
                u, v = spanning_links(np.concatenate(a), np.concatenate(b))
                yield pa.record_batch({"u": u, "v": v})

    cells = _grid(fps)
    return in_blocks(work, cells, cells.select("bucket")).select("bucket", "pair", "id") \
        .mapInArrow(links, "u long, v long")


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Two documents are linked if their fingerprints differ in at most
    ``bits`` bits; ``component_id`` is the smallest doc_id reachable by
    links.  A null text counts as empty, and all texts without words share
    fingerprint zero.  Repeated rows each get their row.  Only the columns
    doc_id and text are read; others may have any name.
    """
    work = Workspace(docs.sparkSession, "simhash")
    fps = work.keep(fingerprints(docs, shingle), "fingerprints")
    classes = work.keep(fps.groupBy(F.col("fp").alias("id")).agg(F.min("doc_id").alias("first")), "classes")
    joined = components(work, close_fingerprints(work, classes.select("id"), bits))
    labels = work.keep(classes.join(joined, F.col("id") == F.col("node"), "left")
                       .select("id", "first", F.coalesce("component", "id").alias("component")), "labels")
    smallest = work.keep(labels.groupBy("component").agg(F.min("first").alias("component_id")), "smallest")
    named = labels.join(smallest, "component").select(F.col("id").alias("fp"), "component_id")
    return fps.join(named, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                                        "component_id")
