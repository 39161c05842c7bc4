"""Choosing good documents by their text and by where they come from.

A classifier judges each text.  Its verdicts are summed up by site, at two
levels (host, and path on the host), as the share of good documents.  Sites
with few documents say little, so each share is drawn towards that of the
level above; how strongly follows from how much sites differ at all
(empirical Bayes).  The site's share is the prior for its documents, and the
text is the evidence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidepool.llm.arrays import slices
from tidepool.llm.workspace import Workspace, small

#: Least association of a feature that the classifier uses; chance gives one
#: in 100,000 features this much.
SURE = 19.5
#: Labelled documents that the classifier learns from, at most.
SAMPLE = 12_000


#: Letters of the stems.
STEMS = (6, 8)


class WordFeatures(dict):
    """Numbers words; ``table`` has each word's features: the checksum of its
    form (letters as a or A, digits as 9, runs shortened), then of its
    letters, and of the stems that it starts with if it is longer."""

    #: Words, and their bytes, that a task remembers.
    LIMIT, BYTES = 500_000, 32 << 20

    def __init__(self):
        super().__init__()
        self.bytes = 0
        self.table = np.zeros((1 << 16, 2 + len(STEMS)), np.int64)

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        self.bytes += len(word)
        if number == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        text = word.decode("utf-8", "replace")
        bare = text.rstrip(".,")
        if bare.isalpha() and (bare.islower() or bare.istitle()):
            letters, form = bare.lower(), ("a" if bare.islower() else "Aa") + text[len(bare):]
        else:
            letters = "".join(filter(str.isalpha, text)).lower()
            form = re.sub(r"(.)\1+", r"\1", "".join(
                ("A" if c.isupper() else "a") if c.isalpha() else "9" if c.isdigit() else c for c in text), flags=re.S)[:8]
        number_of = lambda s: crc32(s.encode("utf-8", "replace"))
        own = number_of("w" + letters)
        self.table[number] = (number_of("f" + form), own,
                              *(number_of("s" + letters[:n]) if len(letters) > n else own for n in STEMS))
        return number


def features(texts: list[bytes], known: WordFeatures) -> list[np.ndarray]:
    """The distinct features of each text: its words and their stems, and
    for each form and for repeats of the word before, how large their share
    is."""
    if len(known) > known.LIMIT or known.bytes > known.BYTES:
        known.clear()
        known.bytes = 0
    out = []
    for text in texts:
        words = text.split()
        if not words:
            out.append(np.zeros(1, np.int64))
            continue
        numbers = np.fromiter(map(known.__getitem__, words), np.int32, len(words))
        distinct, counts = np.unique(numbers, return_counts=True)
        table = known.table[distinct]
        forms, at = np.unique(table[:, 0], return_inverse=True)
        often = np.append(np.bincount(at, counts), (numbers[1:] == numbers[:-1]).sum())
        share = np.clip(np.ceil(np.log2(np.maximum(often / len(words), 2.0 ** -6)) / 2 + 3), 0, 3).astype(np.int64)
        out.append(np.unique(np.concatenate([table[:, 1:].ravel(), forms + ((1 + share[:-1]) << 32),
                                             1 + share[-1:]])))
    return out


def association(a: np.ndarray, b: np.ndarray, n: int, m: int) -> np.ndarray:
    """Log-likelihood ratio (G) of features that are in ``a`` of ``n`` and
    ``b`` of ``m`` documents: how surely their share differs."""
    def part(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9))

    share = (a + b) / max(1, n + m)
    return 2 * (part(a, n * share) + part(b, m * share) + part(n - a, n * (1 - share)) + part(m - b, m * (1 - share)))


class Classifier:
    """Logistic regression on features scaled by their log-count ratios."""

    def __init__(self, rows: list[np.ndarray], good: np.ndarray, steps: int = 150, decay: float = 1e-4):
        at = np.repeat(np.arange(len(rows)), list(map(len, rows)))
        known, flat = np.unique(np.concatenate(rows), return_inverse=True)
        n, m = int(good.sum()), int((~good).sum())
        a, b = (np.bincount(flat[side[at]], minlength=len(known)) for side in (good, ~good))
        chosen = association(a, b, n, m) >= SURE
        ratio = (np.log((a + 0.5) / (n + 1)) - np.log((b + 0.5) / (m + 1)))[chosen]
        self.known = known[chosen]
        used = chosen[flat]
        at, flat = at[used], (np.cumsum(chosen) - 1)[flat[used]]
        self.bias, weight = 0.0, np.full(len(ratio), 0.02)
        balance = np.where(good, 0.5 / n, 0.5 / m)
        first, second = np.zeros(len(ratio)), np.full(len(ratio), 1e-12)
        for step in range(1, steps + 1):
            z = np.bincount(at, (weight * ratio)[flat], len(rows)) + self.bias
            error = (1 / (1 + np.exp(-np.clip(z, -50, 50))) - good) * balance
            g = np.bincount(flat, error[at], len(ratio)) * ratio + decay * weight
            first += 0.1 * (g - first)
            second += 0.01 * (g * g - second)
            weight -= 0.02 * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
            self.bias -= 0.5 * error.sum()
        self.weight = weight * ratio

    def score(self, rows: list[np.ndarray]) -> np.ndarray:
        if not len(self.known):
            return np.full(len(rows), self.bias)
        flat, at = np.concatenate(rows), np.repeat(np.arange(len(rows)), list(map(len, rows)))
        place = np.minimum(np.searchsorted(self.known, flat), len(self.known) - 1)
        return np.bincount(at, np.where(self.known[place] == flat, self.weight[place], 0.0), len(rows)) + self.bias


class Judge:
    """Says how much more likely a text is if it is good than if it isn't:
    well written, and not toxic."""

    def __init__(self, rows: list[np.ndarray], quality: np.ndarray, toxic: np.ndarray):
        """The labels are 1, 0, or -1 where there is none."""
        self.heads = []
        for label, good in ((quality, 1), (toxic, 0)):
            at = np.flatnonzero(label >= 0)
            wanted = label[at] == good
            if wanted.any() and not wanted.all():
                self.heads.append(Classifier([rows[i] for i in at], wanted))

    def evidence(self, rows: list[np.ndarray]) -> np.ndarray:
        """Log-likelihood ratio; large where the judge has learned nothing."""
        against = [-head.score(rows) for head in self.heads] or [np.full(len(rows), -20.0)]
        return np.clip(-np.logaddexp.reduce(against, axis=0), -20, 20)


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Judge:
    """Learn from ``labels`` (doc_id, quality, toxic) of ``docs``; of more
    than ``sample`` labelled documents, those with the smallest hash."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordFeatures()
        for batch in slices(batches, "text"):
            rows = pa.array(features([t or b"" for t in batch.column("text").to_pylist()], known), pa.list_(pa.int64()))
            yield pa.record_batch({"features": rows, "quality": batch.column("quality"), "toxic": batch.column("toxic")})

    chosen = labels.where("quality is not null or toxic is not null").orderBy(F.xxhash64("doc_id"), "doc_id") \
        .limit(sample).select(F.col("doc_id").alias("labelled"), *(
            F.coalesce(F.col(c).cast("int"), F.lit(-1)).alias(c) for c in ("quality", "toxic")))
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")) \
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).select("text", "quality", "toxic") \
        .mapInArrow(of, "features array<long>, quality int, toxic int").toArrow()
    column = lambda c: rows.column(c).to_numpy()
    return Judge([f.values.to_numpy() for f in rows.column("features")], column("quality"), column("toxic"))


def _shrink(level: DataFrame, above: str) -> float:
    """How many documents the share of the level above counts for.

    ``level`` has n and good (expected number of good documents) by site,
    and the share of the level above.  The less the sites' shares differ
    beyond chance, the larger the result.
    """
    share = F.col("good") / F.col("n")
    m = level.agg(F.sum("n").alias("n"), F.count("*").alias("sites"),
                  F.sum(F.col("n") * (share - F.col(above)) ** 2).alias("spread"),
                  F.sum(F.col("n") * F.col(above) * (1 - F.col(above))).alias("chance")).first()
    if not m.n:
        return 1.0
    between = m.spread / m.n - m.chance / m.n * m.sites / m.n
    return min(1e6, max(1.0, m.chance / m.n / between - 1)) if between > 0 else 1e6


def assess(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang", sample: int = SAMPLE) -> DataFrame:
    """``doc_id, evidence, site_share, score, keep`` for every row of ``docs``.

    ``docs`` has doc_id, text and the columns named by ``host`` and ``path``,
    the two levels of a site.  ``score`` is the probability that a document
    is good, given its text and its site; those of 0.5 or more are kept.
    Null texts count as empty, null sites as one site.  Without any labels,
    all documents are kept.  Repeated rows are judged each; other columns
    are ignored.
    """
    work = Workspace(docs.sparkSession, "quality")
    judge = fit(docs, labels, sample)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordFeatures()
        for batch in slices(batches, "text"):
            found = judge.evidence(features([t or b"" for t in batch.column("text").to_pylist()], known))
            yield pa.record_batch({c: batch.column(c) for c in ("doc_id", "host", "path")} | {"evidence": pa.array(found)})

    site = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((host, "host"), (path, "path"))]
    judged = work.keep(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"), *site)
                       .mapInArrow(of, "doc_id long, host string, path string, evidence double"), "judged")

    good = (F.coalesce("quality", F.lit(1)) == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    known = labels.where("quality is not null or toxic is not null").agg(F.avg(good.cast("double"))).first()[0]
    prior = min(0.99, max(0.01, 0.99 if known is None else known))
    posterior = lambda share: 1 / (1 + F.exp(-F.col("evidence")) * (1 - share) / share)
    paths = work.keep(judged.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum(posterior(F.lit(prior))).alias("good"))
                      .withColumn("all", F.lit(prior)), "paths")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"), F.first("all").alias("all"))
    weight = _shrink(hosts, "all")
    hosts = hosts.select("host", ((F.col("good") + weight * F.col("all")) / (F.col("n") + weight)).alias("host_share"))
    paths = work.keep(paths.join(hosts, "host"), "shares")
    weight = _shrink(paths, "host_share")
    shares = work.keep(paths.select("host", "path", (
        (F.col("good") + weight * F.col("host_share")) / (F.col("n") + weight)).alias("site_share")), "sites")
    score = posterior(F.greatest(F.lit(0.01), F.least(F.lit(0.99), "site_share")))
    return judged.join(small(shares), ["host", "path"]).select("doc_id", "evidence", "site_share", score.alias("score")) \
        .withColumn("keep", F.col("score") >= 0.5)
