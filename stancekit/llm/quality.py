"""Judge the quality of documents by a linear model on hashed word n-grams.

Words and runs of punctuation marks, alone and in pairs, are hashed into a
fixed number of weights. A word that stands again next to itself, or after one
other, counts as an n-gram of its own, the same for all words. The model is logistic regression, trained one text at a
time with follow-the-regularised-leader updates, which keep a learning rate for
each weight and leave most weights at 0. A text's score is the sparse product of
its n-gram shares with the weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancekit.llm.rows import add_columns
from stancekit.llm.tokens import LETTERS, SPACED, chunks, mix, split_words
from stancekit.session import materialize

#: Weights that n-grams are hashed into.
WEIGHTS = 1 << 20
#: The model is fitted on about so many labelled texts, with so many n-grams in all at most.
SAMPLE_ROWS, SAMPLE_NGRAMS = 12_000, 15_000_000
#: Passes over the sample, learning rate and its smoothing, and the penalties on the weights' sizes and squares.
PASSES, RATE, SMOOTHING, SIZE_PENALTY, SQUARE_PENALTY = 3, 10.0, 0.05, 0.01, 1e-4

#: Visible ASCII characters other than letters and digits.
MARKS = np.where(LETTERS == 0, SPACED, np.uint64(0))


def ngrams(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text number, weight number) of the words, runs of marks and pairs of neighbours in some texts, and of repeats."""
    words, marks = split_words(data, at, LETTERS), split_words(data, at, MARKS)
    order = np.argsort(np.concatenate((words.start, marks.start)), kind="stable")
    found = np.concatenate((words.hash, marks.hash))[order]
    text = np.repeat(np.tile(np.arange(len(at) - 1), 2), np.concatenate((words.counts(), marks.counts())))[order]
    inside = np.flatnonzero(text[1:] == text[:-1])
    pairs = mix(mix(found[inside]) + found[inside + 1])
    again = [np.flatnonzero((text[k:] == text[:-k]) & (found[k:] == found[:-k])) for k in (1, 2)]
    repeats = np.repeat(np.array([1, 2], np.uint64), [len(a) for a in again])
    place = (np.concatenate((found, pairs, repeats)) & np.uint64(WEIGHTS - 1)).astype(np.int32)
    return np.concatenate((text, text[inside], *(text[a] for a in again))), place


@dataclass
class QualityModel:
    """The weights that are not 0, and the score of a text without n-grams."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The chance of each text to be good."""
        out = np.full(len(texts), self.bias)
        for i, j, data, at in chunks(texts):
            text, place = ngrams(data, at)
            many = np.maximum(np.bincount(text, minlength=j - i), 1)
            out[i:j] += np.bincount(text, self.weights[place], minlength=j - i) / many
        return 1 / (1 + np.exp(-np.clip(out, -50, 50)))


class Leader:
    """Follow the regularised leader: weights follow from sums of gradients, each at its own rate."""

    def __init__(self, size: int):
        self.sums, self.squares = np.zeros(size), np.zeros(size)

    def weights(self, at) -> np.ndarray:
        z, n = self.sums[at], self.squares[at]
        pull = np.maximum(np.abs(z) - SIZE_PENALTY, 0) * -np.sign(z)
        return pull / ((SMOOTHING + np.sqrt(n)) / RATE + SQUARE_PENALTY)

    def learn(self, at: np.ndarray, shares: np.ndarray, weights: np.ndarray, error: float) -> None:
        slope = error * shares
        n = self.squares[at]
        more = n + slope * slope
        self.sums[at] += slope - (np.sqrt(more) - np.sqrt(n)) / RATE * weights
        self.squares[at] = more


def fit(texts: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Train on the weight numbers of each text's n-grams; ``good`` holds 1 or 0 for each text."""
    leader, number = Leader(WEIGHTS + 1), np.arange(len(texts))
    rows = []
    for places in texts:
        at, many = np.unique(places, return_counts=True)
        rows.append((np.append(at, WEIGHTS), np.append(many / max(len(places), 1), 1.0)))
    for turn in range(PASSES):
        for i in np.random.default_rng(turn).permutation(number):
            at, shares = rows[i]
            weights = leader.weights(at)
            chance = 1 / (1 + np.exp(-np.clip(weights @ shares, -50, 50)))
            leader.learn(at, shares, weights, chance - good[i])
    weights = leader.weights(slice(None))
    return QualityModel(weights[:-1].astype(np.float32), float(weights[-1]))


def fit_from_labels(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", rows: int = SAMPLE_ROWS, most: int = SAMPLE_NGRAMS) -> QualityModel:
    """A model of ``label`` (1 or 0) from a sample of the labelled documents.

    About ``rows`` labelled keys are drawn by their hash, so reruns agree.
    Texts are turned into n-gram numbers where they lie. Whole texts are taken
    in hash order until they hold ``most`` n-grams, which bounds what is fitted
    here. Rows without a key or label are left out; of repeated keys the
    highest label counts. Without labels every text gets a score of 0.5.
    """
    spark = docs.sparkSession
    marks = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg((F.max(label) > 0).cast("int").alias("good"))
    marks = marks.withColumn("order", F.xxhash64("key", F.lit(12)))
    share = min(1.0, rows / max(marks.count(), 1))
    chosen = marks.where(F.shiftright("order", 32) < int((2 * share - 1) * 2**31))
    found = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")

    def run(batches):
        for batch in batches:
            out = []
            for i, j, data, at in chunks(batch.column(2)):
                text, place = ngrams(data, at)
                order = np.argsort(text, kind="stable")
                out += np.split(place[order], np.cumsum(np.bincount(text, minlength=j - i))[:-1])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([len(o) for o in out], pa.int64()), pa.array(out, pa.list_(pa.int32()))], names=["order", "good", "n", "places"])

    hashed = materialize(found.select("order", "good", "text").mapInArrow(run, "order long, good int, n long, places array<int>"), spark, "quality-sample")
    sizes = hashed.select("order", "n").toArrow().sort_by("order")
    fits = np.cumsum(sizes["n"].to_numpy()) <= most
    if not fits.any():
        return QualityModel(np.zeros(WEIGHTS, np.float32), 0.0)
    last = int(sizes["order"][int(fits.sum()) - 1].as_py())
    sample = hashed.where(F.col("order") <= last).select("order", "n", "good", "places").toArrow().sort_by([("order", "ascending"), ("n", "ascending")])
    return fit([p.values.to_numpy() for p in sample["places"]], sample["good"].to_numpy())


def judge_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add score (the chance to be good, 0 to 1) and predicted (1 from a score of 0.5 on, else 0).

    Whole texts are scored, each by itself. Null and empty texts have no
    n-grams and get the score that the model starts from. Columns with the names
    of added ones are replaced.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        scores = model.scores(texts)
        return [pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]

    return add_columns(docs, text, "score double, predicted int", compute)
