"""Finding benchmark items inside documents.

An item is short and a document may be long, so their Jaccard similarity says
little; what counts is containment, the share of the item's word shingles
that the document holds.  Items are partitioned by size.  An item's signature
is its k smallest shingle hashes, where k is chosen for the partition so that
a document which lacks the whole signature can't reach the wanted
containment.  Documents are scanned once for signature hashes, and each hit
is then verified on the shingles themselves.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidepool.llm.arrays import WordHashes, gram_hashes, mixed, slices

#: Characters of items that are sent to the executors at a time; more items
#: are searched for in further passes.
BLOCK_CHARS = 16 << 20


def plain(word: bytes) -> str:
    """A word's letters and digits in lower case."""
    return "".join(filter(str.isalnum, word.decode("utf-8", "replace").lower()))


class PlainHashes(WordHashes):
    """Hashes of words by their letters and digits; 0 where there are none."""

    def value(self, word: bytes) -> int:
        key = plain(word).encode()
        return super().value(b"\0" + key) if key else 0


def shingles(text: bytes, n: int) -> list[str]:
    """Runs of ``n`` plain words; all words where there are fewer."""
    words = list(filter(None, map(plain, text.split())))
    return [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []


class Items:
    """The items of one pass, by their signatures."""

    def __init__(self, items: list[tuple[int, bytes]], n: int, least: float):
        self.n, self.least = n, least
        self.parts: dict[int, set[str]] = {}
        self.short: dict[str, list[int]] = defaultdict(list)
        self.holders: dict[int, list[int]] = defaultdict(list)
        hashes, every, runs = PlainHashes(), [], defaultdict(list)
        for number, (_, text) in enumerate(items):
            words = hashes.of(text.split())
            words = words[words != 0]
            grams = np.unique(gram_hashes(words, n))
            self.parts[number] = set(found := shingles(text, n))
            if not len(grams):
                if found:
                    self.short[found[0]].append(number)
                    runs[len(words)].append(gram_hashes(words, len(words)))
                continue
            largest = 1 << (len(grams) - 1).bit_length()  # of the item's size partition
            k = min(len(grams), math.floor((1 - least) * largest + 1e-9) + 1)
            for g in grams[np.argsort(mixed(grams))[:k]].tolist():
                self.holders[g].append(number)
            every.append(grams)
        self.runs = {length: np.unique(np.concatenate(h)) for length, h in runs.items()}
        self.ids = [i for i, _ in items]
        self.signature = np.array(sorted(self.holders), np.uint64)
        self.every = np.unique(np.concatenate(every)) if every else np.zeros(0, np.uint64)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.signature >> np.uint64(44)] = True

    def among(self, grams: np.ndarray, table: np.ndarray) -> np.ndarray:
        return table[np.minimum(np.searchsorted(table, grams), len(table) - 1)] == grams

    def inside(self, texts: list[bytes], words: list[np.ndarray], owner: np.ndarray, begins: np.ndarray) -> Iterator[tuple[int, int]]:
        """Index of a text and number of a short item that is a part of it."""
        every, hits = np.concatenate(words), defaultdict(dict)
        for length, table in self.runs.items():
            runs = gram_hashes(every, length)
            at = np.flatnonzero(self.among(runs, table) & (owner[:len(runs)] == owner[len(owner) - len(runs):]))
            for text, start, run in zip(owner[at].tolist(), (at - begins[owner[at]]).tolist(), runs[at].tolist()):
                if len(words[text]) > length:
                    hits[text][length, run] = start
        for text, found in hits.items():
            kept = list(filter(None, map(plain, texts[text].split())))
            for (length, _), start in found.items():
                for number in self.short.get(" ".join(kept[start:start + length]), ()):
                    yield text, number

    def search(self, texts: list[bytes], hashes: WordHashes) -> Iterator[tuple[int, int, float | None]]:
        """Index of a text, number of an item in it, and its containment."""
        words = [h[h != 0] for h in map(hashes.of, map(bytes.split, texts))]
        owner = np.repeat(np.arange(len(texts)), list(map(len, words)))
        grams = gram_hashes(np.concatenate(words), self.n)
        at = np.flatnonzero(self.maybe[grams >> np.uint64(44)] & (owner[:len(grams)] == owner[len(owner) - len(grams):]))
        at = at[self.among(grams[at], self.signature)] if len(self.signature) else at[:0]
        hits = defaultdict(set)
        for text, gram in set(zip(owner[at].tolist(), grams[at].tolist())):
            hits[text].update(self.holders[gram])
        begins = np.cumsum([0, *map(len, words)])
        for text, numbers in hits.items():
            own = grams[begins[text]:max(begins[text], begins[text + 1] - self.n + 1)]
            kept = list(filter(None, map(plain, texts[text].split())))
            held = {" ".join(kept[i:i + self.n]) for i in np.flatnonzero(self.among(own, self.every)).tolist()}
            for number in sorted(numbers):
                share = len(self.parts[number] & held) / len(self.parts[number])
                if share >= self.least - 1e-9:
                    yield text, number, share
        if self.short:
            for text, h in enumerate(words):
                if 0 < len(h) < self.n:
                    for number in self.short.get(shingles(texts[text], self.n)[0], ()):
                        yield text, number, 1.0
            for text, number in self.inside(texts, words, owner, begins):
                yield text, number, None


def find_leaks(docs: DataFrame, items: DataFrame, shingle: int = 5, least: float = 0.8) -> DataFrame:
    """``doc_id, item_id, containment`` for each item found in a document.

    ``docs`` has doc_id and text, ``items`` item_id and text; words are
    compared by their letters and digits in lower case.  An item is found if
    the document holds at least ``least`` of its distinct shingles.  An item
    with fewer words than a shingle is found where these words follow each
    other; its containment is 1 if the document has no others, else null, as
    such a hit may be a common phrase.  Null and empty texts match nothing; repeated rows are found each;
    other columns are ignored.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text")) \
        .where("length(text) > 0")
    passes = max(1, math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARS))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    found = None
    for number in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect()
        index = Items([(r.item_id, bytes(r.text)) for r in rows], shingle, least)

        def search(batches: Iterator[pa.RecordBatch], index: Items = index) -> Iterator[pa.RecordBatch]:
            hashes = PlainHashes()
            for batch in slices(batches, "text"):
                hits = list(index.search([t or b"" for t in batch.column("text").to_pylist()], hashes))
                if hits:
                    text, item, share = zip(*hits)
                    yield pa.record_batch({"doc_id": batch.column("doc_id").take(pa.array(text)),
                                           "item_id": pa.array([index.ids[i] for i in item], pa.int64()),
                                           "containment": pa.array(share, pa.float64())})

        one = texts.mapInArrow(search, "doc_id long, item_id long, containment double")
        found = one if found is None else found.unionByName(one)
    return found


def drop_leaks(docs: DataFrame, items: DataFrame, shingle: int = 5, least: float = 0.8) -> DataFrame:
    """The rows of ``docs`` in which no item is found, besides short ones
    that are a part of the document and may be common phrases."""
    leaks = find_leaks(docs, items, shingle, least).where("containment is not null").select(F.col("doc_id").alias("__leak")).distinct()
    return docs.join(leaks, docs["doc_id"] == F.col("__leak"), "left_anti")
