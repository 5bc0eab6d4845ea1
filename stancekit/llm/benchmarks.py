"""Find benchmark passages in documents.

A window is 13 consecutive words of a benchmark item. A document can hold it
only if it holds the window's rarest word, so only that word is looked up;
the word's place in the window gives the one possible position, which must
lie inside the document, and there all words are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancekit.llm.rows import add_columns
from stancekit.llm.tokens import LETTERS, HashTable, signed, split_words, text_bytes, word_runs

WINDOW = 13
#: Items that are sent to the tasks together; further ones follow in blocks of this size.
BLOCK_ITEMS = 20_000


class Windows:
    """Distinct windows of a block of items, by their rarest word."""

    def __init__(self, items: list[tuple[str, str]], size: int):
        data, at = text_bytes(pa.array([t for _, t in items], pa.string()))
        words = split_words(data, at, LETTERS)
        found: dict[bytes, set[str]] = {}
        for (name, _), a, b in zip(items, words.first[:-1], words.first[1:]):
            for i in range(a, max(b - size, a) + 1 if b > a else a):
                found.setdefault(words.hash[i : min(i + size, b)].tobytes(), set()).add(name)
        self.words = [np.frombuffer(w, np.uint64) for w in found]
        self.items = [sorted(x) for x in found.values()]
        self.vocabulary = HashTable(words.hash)

    def order_by(self, counts: np.ndarray) -> None:
        """Index each window by its rarest word; ``counts`` go with the vocabulary."""
        known = self.vocabulary.members
        self.length = np.array([len(w) for w in self.words], np.int64)
        self.start = np.concatenate(([0], np.cumsum(self.length)))[:-1]
        self.flat = np.concatenate(self.words) if self.words else np.zeros(0, np.uint64)
        offsets, rarest = [], []
        for w in self.words:
            k = int(np.argmin(counts[np.searchsorted(known, w)]))
            offsets.append(k)
            rarest.append(w[k])
        rarest = np.array(rarest, np.uint64)
        self.keys = HashTable(rarest)
        at = np.searchsorted(self.keys.members, rarest)
        self.by_key = np.argsort(at, kind="stable")
        self.key_first = np.searchsorted(at[self.by_key], np.arange(len(self.keys.members) + 1))
        self.offset = np.array(offsets, np.int64)

    def places(self, words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(first word, window) of every occurrence in a run of texts."""
        at, key = self.keys.find(words.hash)
        for i in range(0, len(at), 100_000):
            spots, own = at[i : i + 100_000], key[i : i + 100_000]
            many = self.key_first[own + 1] - self.key_first[own]
            begin = np.repeat(self.key_first[own] - np.concatenate(([0], np.cumsum(many)[:-1])), many) + np.arange(many.sum())
            window = self.by_key[begin]
            first = np.repeat(spots, many) - self.offset[window]
            text = np.searchsorted(words.first, np.repeat(spots, many), side="right") - 1
            keep = (first >= words.first[text]) & (first + self.length[window] <= words.first[text + 1])
            for k in range(int(self.length.max(initial=0))):
                first, window = first[keep], window[keep]
                there = k < self.length[window]
                word = np.minimum(k, self.length[window] - 1)
                keep = ~there | (words.hash[first + word] == self.flat[self.start[window] + word])
            yield first[keep], window[keep]


def _word_counts(docs: DataFrame, text: str, vocabulary: HashTable) -> np.ndarray:
    """How often each benchmark word stands in all documents."""

    def run(batches):
        counts = np.zeros(len(vocabulary.members), np.int64)
        for batch in batches:
            for _, _, words in word_runs(batch.column(0), LETTERS):
                counts += np.bincount(vocabulary.find(words.hash)[1], minlength=len(counts))
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], names=["word", "n"])

    counts = np.zeros(len(vocabulary.members), np.int64)
    for r in docs.select(text).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[r["word"]] = r["n"]
    return counts


def _blocks(benchmark: DataFrame, item: str, text: str, size: int) -> Iterator[list[tuple[str, str]]]:
    block: list[tuple[str, str]] = []
    for r in benchmark.select(F.col(item).cast("string"), F.coalesce(text, F.lit(""))).toLocalIterator():
        block.append((r[0] or "", r[1]))
        if len(block) == size:
            yield block
            block = []
    if block:
        yield block


def mark_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
                            window: int = WINDOW, share: float = 0.05, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Add n_words, n_hit, n_items, items_sha256 and contaminated.

    An item of fewer than ``window`` words, but not none, is one window. A
    word inside any occurrence of a window is hit. A document is contaminated
    when at least the given share of its words is hit. Null and empty texts
    have no words and are clean; so is everything when the benchmark is empty.
    Repeated items count once; a null item_id counts as an empty name. Rows
    are judged one by one; columns with the names of added ones are replaced.
    """
    marks = "_hits array<long>, _items array<string>"
    found = docs
    for items in _blocks(benchmark, item, item_text, block_items):
        windows = Windows(items, window)
        if windows.words:
            windows.order_by(_word_counts(docs, text, windows.vocabulary))
            found = _add_hits(found, text, windows, marks)

    def compute(texts: pa.Array, hits: list | None, names: list | None) -> list[pa.Array]:
        n_words = np.concatenate([w.counts() for _, _, w in word_runs(texts, LETTERS)] or [np.zeros(0, np.int64)])
        n_hit, n_items, digests = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64), [hashlib.sha256(b"").hexdigest()] * len(texts)
        for i, ranges in enumerate(hits or ()):
            if ranges:
                covered, over = 0, 0
                for first, end in sorted(zip(ranges[::2], ranges[1::2])):
                    covered += max(0, end - max(first, over))
                    over = max(over, end)
                own = sorted(set(names[i]))
                n_hit[i], n_items[i], digests[i] = covered, len(own), hashlib.sha256(",".join(own).encode()).hexdigest()
        bad = (n_hit > 0) & (n_hit >= share * n_words - 1e-9)
        return [pa.array(n_words), pa.array(n_hit), pa.array(n_items), pa.array(digests, pa.string()), pa.array(bad)]

    fields = "n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean"
    return add_columns(found, text, fields, compute, uses=["_hits", "_items"] if found is not docs else [])


def _add_hits(docs: DataFrame, text: str, windows: Windows, fields: str) -> DataFrame:
    """Append a block's hit word ranges (first, end, first, end, ...) and items to those of earlier blocks."""

    def compute(texts: pa.Array, hits: list | None, names: list | None) -> list[pa.Array]:
        hits, names = hits or [None] * len(texts), names or [None] * len(texts)
        for i, _, words in word_runs(texts, LETTERS):
            for first, window in windows.places(words):
                for f, w, t in zip(first.tolist(), window.tolist(), (np.searchsorted(words.first, first, side="right") - 1).tolist()):
                    start = f - int(words.first[t])
                    hits[i + t] = (hits[i + t] or []) + [start, start + int(windows.length[w])]
                    names[i + t] = sorted({*(names[i + t] or ()), *windows.items[w]})
        return [pa.array(hits, pa.list_(pa.int64())), pa.array(names, pa.list_(pa.string()))]

    return add_columns(docs, text, fields, compute, uses=["_hits", "_items"])


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    marked = mark_benchmark_passages(docs.withColumn("_own", F.struct(*docs.columns)), benchmark, **options)
    return marked.where("not contaminated").select("_own.*")
