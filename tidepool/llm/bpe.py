"""Byte-pair encoding and decoding in constant memory.

The encoder reads a piece of text once and emits a token as soon as no later
symbol can change it.  How far ahead it must look follows from the merge
list: a merge is only undone by an earlier merge that takes its last part
away, which in turn depends on still earlier merges, so the chain ends.
"""

from __future__ import annotations

import json
import unicodedata
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidepool.llm.arrays import slices

#: Encoded words, and pieces of words, that a task remembers, and the bytes
#: or characters of the longest ones among them.
REMEMBERED, LONGEST = 300_000, 48
#: Symbols that a long piece is encoded by at a time, besides the lookahead.
STEP = 256


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte: itself where it
    is printable, else the next free one from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b if b in plain else next(free)) for b in range(256)]


class Merges:
    """A merge list with what follows from it."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], suffix: str):
        self.ids, self.suffix = vocab, suffix
        self.rank = {tuple(m): i for i, m in enumerate(merges)}
        self.symbols = {c: 1 for c in byte_alphabet()} | {c + suffix: 1 for c in byte_alphabet()}
        self.lookahead = self._lookahead(merges)
        self.never = len(merges)
        pairs = np.array([(vocab[a] << 32) + vocab[b] for a, b in merges], np.int64)
        self.order = np.argsort(pairs)
        self.pairs = pairs[self.order]
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int32)

    def _lookahead(self, merges: list[tuple[str, str]]) -> int:
        """Symbols after a token that can still change it.

        For each merge in order: the parts at its right edge (its second
        part, that part's second part, ...) could each have been taken by an
        earlier merge with what follows.  ``after`` keeps, by first part,
        the rank of such merges and the longest reach up to each.
        """
        made: dict[str, tuple[int, str]] = {}
        after: dict[str, tuple[list[int], list[int]]] = {}
        most = 0
        for rank, (a, b) in enumerate(merges):
            reach, limit, edge = 0, rank, b
            while True:
                ranks, reaches = after.get(edge, ((), ()))
                if i := bisect_left(ranks, limit):
                    reach = max(reach, reaches[i - 1])
                if edge not in made:
                    break
                limit, edge = made[edge]
            made.setdefault(a + b, (rank, b))
            self.symbols.setdefault(a + b, self.symbols[a] + self.symbols[b])
            ranks, reaches = after.setdefault(a, ([], []))
            ranks.append(rank)
            reaches.append(max(reach + self.symbols[b], reaches[-1] if reaches else 0))
            most = max(most, reaches[-1])
        return most

    def merge(self, parts: list[str]) -> list[str]:
        """Merge the pair with the earliest rule, the leftmost first, until
        no rule applies."""
        get, never = self.rank.get, len(self.rank)
        ranks = [get(pair, never) for pair in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < never:
            i = ranks.index(best)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = get((parts[i - 1], parts[i]), never)
            if i < len(ranks):
                ranks[i] = get((parts[i], parts[i + 1]), never)
        return parts

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rule of each pair of ids, or ``never``."""
        pair = (left.astype(np.int64) << 32) + right
        at = np.minimum(np.searchsorted(self.pairs, pair), self.never - 1)
        return np.where(self.pairs[at] == pair, self.order[at], self.never)

    def merge_all(self, ids: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """As :meth:`merge`, for many pieces at once: ``ids`` holds the
        symbols of all, ``sizes`` how many each has.  Each pass does the
        next merge of every piece that has one."""
        out: list[bytes] = [b""] * len(sizes)
        names = np.arange(len(sizes))
        starts = np.cumsum(sizes) - sizes
        rank = np.append(self.ranks(ids[:-1], ids[1:]), self.never)
        rank[starts + sizes - 1] = self.never
        while len(names):
            best = np.minimum.reduceat(rank, starts)
            done = best == self.never
            if done.any():
                for n, i, j in zip(names[done].tolist(), starts[done].tolist(), (starts + sizes)[done].tolist()):
                    out[n] = ids[i:j].tobytes()
                keep = np.repeat(~done, sizes)
                ids, rank, names, sizes, best = ids[keep], rank[keep], names[~done], sizes[~done], best[~done]
                starts = np.cumsum(sizes) - sizes
                if not len(names):
                    break
            owner = np.repeat(np.arange(len(names)), sizes)
            found = np.flatnonzero(rank == best[owner])
            at = found[np.append(True, owner[found[1:]] != owner[found[:-1]])]
            ids[at] = self.merged[best]
            last = at + 1 == starts + sizes - 1
            rank[at] = np.where(last, self.never, self.ranks(ids[at], ids[np.minimum(at + 2, len(ids) - 1)]))
            before = at[at > starts] - 1
            rank[before] = self.ranks(ids[before], ids[before + 1])
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            ids, rank, sizes = ids[keep], rank[keep], sizes - 1
            starts = np.cumsum(sizes) - sizes
        return out

    def tokens(self, symbols: str) -> Iterator[str]:
        """Tokens of one piece, each emitted once it is stable."""
        start, parts = 0, []
        while start < len(symbols):
            stop = start + STEP + 2 * self.lookahead
            ended = stop >= len(symbols)
            parts = list(symbols[start:stop])
            if ended:
                parts[-1] += self.suffix
            for token in self.merge(parts):
                size = self.symbols[token]
                if not ended and start + size + self.lookahead > stop:
                    break
                yield token
                start += size


class Tokenizer:
    """Encoder and decoder for a tokenizer file of byte symbols and merges."""

    def __init__(self, spec: str):
        d = json.loads(spec)
        split = next(p for p in d["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.piece = regex.compile(split["pattern"]["Regex"])
        self.added = {t["content"]: t["id"] for t in d["added_tokens"]}
        self.special = regex.compile("|".join(map(regex.escape, self.added))) if self.added else None
        model = d["model"]
        self.merges = Merges(model["vocab"], [tuple(m) for m in model["merges"]], model["end_of_word_suffix"] or "")
        self.surface = [b""] * (1 + max([*model["vocab"].values(), *self.added.values()]))
        for token, i in [*model["vocab"].items(), *self.added.items()]:
            self.surface[i] = token.encode()
        self.alphabet = byte_alphabet()
        self.first = np.array([model["vocab"][c] for c in self.alphabet], np.int32)
        self.last = np.array([model["vocab"][c + self.merges.suffix] for c in self.alphabet], np.int32)
        self.words: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def long_piece(self, piece: str) -> bytes:
        symbols = "".join(self.alphabet[b] for b in piece.encode())
        return np.array([self.merges.ids[t] for t in self.merges.tokens(symbols)], np.int32).tobytes()

    def learn_pieces(self, pieces: set[str]) -> None:
        """Encode pieces that aren't remembered."""
        new = [p for p in pieces if p not in self.pieces]
        self.pieces |= {p: self.long_piece(p) for p in new if len(p) > STEP}
        if short := [p for p in new if len(p) <= STEP]:
            coded = [p.encode() for p in short]
            sizes = np.fromiter(map(len, coded), np.int64, len(coded))
            data = np.frombuffer(b"".join(coded), np.uint8)
            ids, ends = self.first[data], np.cumsum(sizes) - 1
            ids[ends] = self.last[data[ends]]
            self.pieces |= zip(short, self.merges.merge_all(ids, sizes))

    def split(self, word: bytes) -> list[str | int]:
        """Pieces and added tokens of a stretch without ASCII white space,
        which no piece, composed character or added token spans."""
        text, out, start = word.decode("utf-8", "replace"), [], 0
        for m in self.special.finditer(text) if self.special else ():
            out += [*self.plain_pieces(text[start:m.start()]), self.added[m[0]]]
            start = m.end()
        return [*out, *self.plain_pieces(text[start:])] if out else self.plain_pieces(text)

    def plain_pieces(self, text: str) -> list[str]:
        if not text.isascii():
            # Lower case is taken letter by letter, without a final sigma.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self.piece.findall(text.lower())

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Token ids of UTF-8 texts."""
        if len(self.words) > REMEMBERED:
            self.words, self.pieces = {}, {}
        split = [t.split() for t in texts]
        new = {w: self.split(w) for w in set().union(*split).difference(self.words)}
        self.learn_pieces({p for ps in new.values() for p in ps if isinstance(p, str)})
        for w, ps in new.items():
            self.words[w] = b"".join(self.pieces[p] if isinstance(p, str) else np.int32(p).tobytes() for p in ps)
        ids = [np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32) for words in split]
        # A script without spaces has whole paragraphs as words, which rarely come again.
        for w, ps in new.items():
            if len(w) > LONGEST:
                del self.words[w]
                for p in ps:
                    if isinstance(p, str) and len(p) > LONGEST:
                        self.pieces.pop(p, None)
        return ids


class Decoder:
    """Turns token ids into UTF-8 text as they come.

    The state is whether a token has been written (a space parts two
    tokens) and the bytes of a character that is not complete yet.
    """

    def __init__(self, surface: list[bytes]):
        self.surface, self.begun, self.rest = surface, False, b""

    def feed(self, ids: np.ndarray) -> bytes:
        if not len(ids):
            return b""
        data = self.rest + b" " * self.begun + b" ".join(map(self.surface.__getitem__, ids.tolist()))
        self.begun = True
        whole = len(data)
        for back in range(1, min(4, len(data)) + 1):
            lead = data[-back]
            if lead & 0xC0 != 0x80:
                if lead >= 0xC0 and back < 2 + (lead >= 0xE0) + (lead >= 0xF0):
                    whole -= back
                break
        self.rest = data[whole:]
        return data[:whole]


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """The tokenizer file's content, from any storage that Spark reads."""
    return spark.read.text(path, wholetext=True).first()[0]


def encode(docs: DataFrame, spec: str) -> DataFrame:
    """``doc_id, ids`` (array<int>) for every row of ``docs`` (doc_id, text).

    ``spec`` is the content of a tokenizer file.  A null or empty text has
    no ids; repeated rows are encoded each; other columns are ignored.
    """
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(spec)
        for batch in slices(batches, "text"):
            ids = tokenizer.encode([t or b"" for t in batch.column("text").to_pylist()])
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "ids": pa.ListArray.from_arrays(ends, np.concatenate(ids))})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")) \
        .mapInArrow(of, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, spec: str) -> DataFrame:
    """``doc_id, ids, decoded`` for every row of ``encoded`` (doc_id, ids).

    The text is the tokens' own strings, parted by a space, as for every
    tokenizer file that names no decoder.  Null ids decode to an empty text.
    """
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surface = Tokenizer(spec).surface
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                texts = []
                for row in part.column("ids"):
                    ids = row.values.to_numpy() if row.is_valid else np.zeros(0, np.int32)
                    decoder = Decoder(surface)
                    texts.append(b"".join(decoder.feed(ids[i:i + 65536]) for i in range(0, len(ids), 65536)))
                yield pa.record_batch({"doc_id": part.column("doc_id"), "ids": part.column("ids"),
                                       "decoded": pa.array(texts, pa.binary()).cast(pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(of, "doc_id long, ids array<int>, decoded string")
