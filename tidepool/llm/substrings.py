"""Removing long passages that documents repeat.

The runs of words of a corpus form a De Bruijn graph: each run of ``window``
words is an edge.  Following a text, edges whose rarest part (the run of
``ANCHOR`` words with the smallest hash) is the same are one unbranched path,
so the graph is compacted before anything is shuffled.  Joins then find the
paths that occur again.  Only where different paths share an anchor, which is
where the graph branches, are their edges compared one by one.  Each path and
edge keeps its source coordinates, which tell the first occurrence from the
later ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from tidepool.llm.arrays import WordHashes, gram_hashes, mixed, slices
from tidepool.llm.workspace import Workspace

#: Words of an anchor.
ANCHOR = 6
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
PLACE = np.uint64((1 << 28) - 1)


class Edges:
    """The runs of ``window`` words in some texts.

    ``gram`` has their hashes, ``anchor`` the hash and place of the smallest
    run of ANCHOR words in each, ``owner`` the text of each word, ``begins``
    where each text starts, and ``valid`` tells runs within one text.
    """

    def __init__(self, texts: list[bytes], window: int, hashes: WordHashes):
        words = [hashes.of(t.split()) for t in texts]
        self.owner = np.repeat(np.arange(len(texts)), list(map(len, words)))
        self.begins = np.cumsum([0, *map(len, words)])
        self.words = np.concatenate(words)
        self.gram = mixed(gram_hashes(self.words, window))
        count = len(self.gram)
        self.valid = self.owner[:count] == self.owner[len(self.owner) - count:]
        if not count:
            self.anchor = self.gram
            return
        least = gram_hashes(self.words, ANCHOR)
        least = mixed(least) & ~PLACE | np.arange(len(least), dtype=np.uint64)
        span, wide = 1, window - ANCHOR + 1
        while 2 * span <= wide:
            least, span = np.minimum(least[:len(least) - span], least[span:]), 2 * span
        self.anchor = np.minimum(least[:count], least[wide - span:][:count])


def paths(docs: DataFrame, window: int) -> DataFrame:
    """``anchor, path, doc_id, start, edges`` for each unbranched path."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches, "text"):
            e = Edges([t or b"" for t in batch.column("text").to_pylist()], window, hashes)
            at = np.flatnonzero(e.valid)
            if not len(at):
                continue
            new = np.append(True, (e.anchor[at[1:]] != e.anchor[at[:-1]]) | (np.diff(at) > 1))
            first, last = at[new], at[np.append(new[1:], True)]
            path = mixed(e.gram[first] ^ mixed(e.gram[last] + (last - first).astype(np.uint64)))
            owner = e.owner[first]
            yield pa.record_batch({
                "anchor": (e.anchor[first] >> np.uint64(28)).view(np.int64), "path": path.view(np.int64),
                "doc_id": batch.column("doc_id").take(pa.array(owner)),
                "start": (first - e.begins[owner]).astype(np.int32), "edges": (last - first + 1).astype(np.int32)})

    return docs.mapInArrow(of, "anchor long, path long, doc_id long, start int, edges int")


def _edges_of(docs: DataFrame, window: int) -> DataFrame:
    """``anchor, gram, doc_id, start`` for the edges of the paths listed in
    ``open`` (start, edges) of each document."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches, "text"):
            e = Edges([t or b"" for t in batch.column("text").to_pylist()], window, hashes)
            opened = batch.column("open")
            owner = np.repeat(np.arange(batch.num_rows), np.diff(opened.offsets.to_numpy()))
            flat = opened.flatten()
            start, edges = (flat.field(f).to_numpy() for f in ("start", "edges"))
            skipped = np.arange(edges.sum()) - np.repeat(np.cumsum(edges) - edges, edges)
            owner, start = np.repeat(owner, edges), np.repeat(start, edges) + skipped
            at = e.begins[owner] + start
            yield pa.record_batch({
                "anchor": (e.anchor[at] >> np.uint64(28)).view(np.int64), "gram": e.gram[at].view(np.int64),
                "doc_id": batch.column("doc_id").take(pa.array(owner)), "start": start.astype(np.int32)})

    return docs.mapInArrow(of, "anchor long, gram long, doc_id long, start int")


def _later(work: Workspace, rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows with an equal one earlier in the corpus."""
    place = F.struct("doc_id", "start")
    first = work.keep(rows.groupBy(*keys).agg(F.min(place).alias("first"), F.count("*").alias("n"))
                      .where("n > 1").drop("n"), "first")
    return rows.join(first, keys).where(place > F.col("first")).drop("first")


def repeated_spans(docs: DataFrame, window: int = 20) -> DataFrame:
    """``doc_id, start, stop``: word ranges whose every run of ``window``
    words starts earlier, in a smaller doc_id or before in the same text.

    ``docs`` has doc_id (long) and text (binary).  Ranges may overlap.
    """
    if window < 2 * ANCHOR:
        raise ValueError(f"window must have at least {2 * ANCHOR} words")
    work = Workspace(docs.sparkSession, "substrings")
    found = paths(docs, window)
    anchors = work.keep(
        found.groupBy("anchor").agg(F.count("*").alias("n"), F.min("path").alias("low"), F.max("path").alias("high"))
        .where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("branches")), "anchors")
    shared = work.keep(found.join(anchors, "anchor"), "shared")
    again = _later(work, shared, ["anchor", "path"])
    whole = again.select("doc_id", "start", (F.col("start") + F.col("edges") + window - 1).alias("stop"))

    opened = shared.where("branches").groupBy("anchor", "path").agg(
        F.min(F.struct("doc_id", "start", "edges")).alias("p")).select("p.*")
    listed = opened.groupBy("doc_id").agg(F.collect_set(F.struct("start", "edges")).alias("open"))
    edges = work.keep(_edges_of(docs.join(listed, "doc_id"), window), "edges")
    single = _later(work, edges, ["anchor", "gram"]).select("doc_id", "start", (F.col("start") + window).alias("stop"))
    return whole.unionByName(single)


def cut(text: bytes, starts: np.ndarray, stops: np.ndarray) -> tuple[bytes, int, int]:
    """Text without the words in the ranges, its words, and those removed."""
    if not len(starts):
        return text, len(text.split()), 0
    begins = np.fromiter((m.start() for m in WORD.finditer(text)), np.int64)
    depth = np.zeros(len(begins) + 1, np.int64)
    np.add.at(depth, np.minimum(starts, len(begins)), 1)
    np.add.at(depth, np.minimum(stops, len(begins)), -1)
    gone = np.cumsum(depth)[:-1] > 0
    edge = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
    ends = np.append(begins, len(text))
    out, at = [], 0
    for i, j in edge.reshape(-1, 2).tolist():
        out.append(text[at:ends[i]])
        at = ends[j]
    return b"".join([*out, text[at:]]), len(begins), int(gone.sum())


def remove_repeats(docs: DataFrame, window: int = 20, carried: Sequence[str] = ()) -> DataFrame:
    """``doc_id, text, n_words, n_removed`` for every row of ``docs``, and
    ``row`` with its columns ``carried`` if there are any.

    Words are parted by ASCII white space.  A word goes if it lies in a run
    of ``window`` words that also starts earlier: in a smaller doc_id, or
    before in the same document.  All runs are judged on the texts as given.
    Other text stays as it is.  A null text counts as empty.  A doc_id names
    one text: rows that repeat it are one document and get the same result.
    Only doc_id and text are read; other columns may have any name.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
                        *([F.struct(*carried).alias("row")] if carried else []))
    spans = repeated_spans(texts.select("doc_id", "text"), window).groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans")):
                found = spans.values
                rows.append(cut(text, *((found.field(f).to_numpy() for f in ("start", "stop"))
                                        if found is not None else ((), ()))))
            text, words, removed = zip(*rows)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": pa.array(text, pa.binary()).view(pa.string()),
                                   "n_words": pa.array(words, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
                                  | ({"row": batch.column("row")} if carried else {}))

    schema = StructType.fromDDL("doc_id long, text string, n_words long, n_removed long")
    return texts.join(spans, "doc_id", "left").mapInArrow(of, StructType([*schema, *texts.schema[2:]]))
