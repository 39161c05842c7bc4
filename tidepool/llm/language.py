"""Language identification by a convolutional network over bytes.

The network looks at windows of a fixed number of bytes.  Filters of several
widths slide over a window; the strongest response of each filter feeds a
softmax over the languages.  A text's answer is the mean over all its
windows.  Training is plain numpy on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tidepool.llm.arrays import slices
from tidepool.llm.workspace import Workspace, small

WIDTHS = (2, 3, 4)
FILTERS = 8
#: Bytes of a window.
WINDOW = 256
#: Labelled texts per language that the network learns from.
SAMPLE = 1000
#: Windows that a task looks at together.
TOGETHER = 2048


def windows(text: bytes) -> np.ndarray:
    """A text as rows of WINDOW bytes, the last one filled up with spaces;
    ASCII letters in lower case."""
    data = text.lower()
    count = max(1, -(-len(data) // WINDOW))
    return np.frombuffer(data.ljust(count * WINDOW), np.uint8).reshape(count, WINDOW)


class Network:
    """Filters over one-hot bytes: for each width a table of responses by
    offset, byte and filter; then weights from filters to languages."""

    def __init__(self, languages: list[str], seed: int = 1):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.tables = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.out = rng.normal(0, 0.3, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def train(self, x: np.ndarray, y: np.ndarray, steps: int = 600, batch: int = 64, rate: float = 0.02) -> None:
        """Adam on the cross-entropy, languages equally often."""
        rng = np.random.default_rng(2)
        members = [np.flatnonzero(y == k) for k in range(len(self.languages))]
        params = [*self.tables, self.out, self.bias]
        first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
        for step in range(1, steps + 1):
            label = rng.integers(0, len(members), batch)
            rows = x[[rng.choice(members[k]) for k in label]]
            best, places = [], []
            for table, width in zip(self.tables, WIDTHS):
                n = WINDOW - width + 1
                response = sum(table[j][rows[:, j:j + n]] for j in range(width))
                places.append(response.argmax(1))
                best.append(np.take_along_axis(response, places[-1][:, None], 1)[:, 0])
            pooled = np.concatenate(best, 1)
            active = np.maximum(pooled, 0)
            error = self.softmax(active @ self.out + self.bias)
            error[np.arange(batch), label] -= 1
            error /= batch
            back = (error @ self.out.T) * (pooled > 0)
            grads = []
            for k, (table, width) in enumerate(zip(self.tables, WIDTHS)):
                g = np.zeros_like(table)
                part = back[:, k * FILTERS:(k + 1) * FILTERS]
                for j in range(width):
                    hit = np.take_along_axis(rows, places[k] + j, 1)
                    np.add.at(g[j], (hit, np.arange(FILTERS)), part)
                grads.append(g)
            grads += [active.T @ error, error.sum(0)]
            for p, g, m, v in zip(params, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)

    @staticmethod
    def softmax(z: np.ndarray) -> np.ndarray:
        e = np.exp(z - z.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    def prepare(self) -> None:
        """Add up the responses to every pair of bytes, so that a window
        needs one look-up for two bytes."""
        two = lambda t: (t[0][:, None] + t[1][None]).reshape(65536, FILTERS)
        a, b, c = self.tables
        self.pairs = [two(a), two(b), b[2], two(c), two(c[2:])]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Of each language, for rows of WINDOW bytes."""
        pair = x[:, :-1].astype(np.uint16) << 8 | x[:, 1:]
        two, three, third, four, fourth = self.pairs
        pooled = np.concatenate([
            two[pair].max(1),
            (three[pair[:, :-1]] + third[x[:, 2:]]).max(1),
            (four[pair[:, :-2]] + fourth[pair[:, 2:]]).max(1)], 1)
        return self.softmax(np.maximum(pooled, 0) @ self.out + self.bias)


def fit(labelled: DataFrame, sample: int = SAMPLE) -> Network | None:
    """Train on ``labelled`` (doc_id, text, lang); None without any labels.

    At most ``sample`` texts of each language are used, chosen by a hash of
    doc_id, so a rare language counts as much as a common one.  The network
    sees every window of these texts.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    labelled = labelled.where("lang is not null and length(text) > 0").select("lang", "doc_id", "text")
    # About twice the sample goes to the ranking, however many texts a language has.
    shares = Workspace(labelled.sparkSession, "languages").keep(
        labelled.groupBy("lang").agg((F.lit(2.0 * sample + 50) / F.count("*")).alias("share")), "shares")
    lucky = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 30)) < F.col("share") * (1 << 30)
    rows = labelled.join(small(shares), "lang").where(lucky) \
        .withColumn("n", F.row_number().over(order)).where(F.col("n") <= sample).select("lang", "text").collect()
    if not rows:
        return None
    network = Network(sorted({r.lang for r in rows}))
    parts = [(windows(r.text.encode()), network.languages.index(r.lang)) for r in rows]
    network.train(np.concatenate([w for w, _ in parts]), np.repeat([k for _, k in parts], [len(w) for w, _ in parts]))
    return network


def identify(docs: DataFrame, network: Network | None) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs`` (doc_id, text).

    The score is the mean probability over the text's windows.  A text that
    is null or has no letter is ``und`` with score 0, and so is every text if
    there is no network.  Other columns are ignored.
    """
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network.prepare()
        for batch in slices(batches, "text"):
            parts = [windows(t or b"") for t in batch.column("text").to_pylist()]
            rows = np.concatenate(parts)
            p = np.concatenate([network.probabilities(rows[i:i + TOGETHER]) for i in range(0, len(rows), TOGETHER)])
            sizes = np.fromiter(map(len, parts), np.int64)
            mean = np.add.reduceat(p, np.cumsum(sizes) - sizes, axis=0, dtype=np.float64) / sizes[:, None]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "letters": batch.column("letters"),
                "lang_pred": pa.array([network.languages[k] for k in mean.argmax(1)]), "score": np.minimum(mean.max(1), 1.0)})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"),
                        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    if network is None:
        return texts.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    seen = texts.mapInArrow(of, "doc_id long, letters boolean, lang_pred string, score double")
    return seen.select("doc_id", F.when(F.col("letters"), F.col("lang_pred")).otherwise("und").alias("lang_pred"),
                       F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"))
