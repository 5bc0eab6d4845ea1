"""Severity grades of abusive text from an ordinal regression on sparse word features.

A cumulative-link model gives each text one score, the sum of the weights of
the features it holds; ordered thresholds turn the score into the chances of
the grades 0 (clean), 1, 2, ... All thresholds share the same weights. Word
beginnings are features besides whole words, so inflected forms count too.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancekit.llm.rows import add_columns
from stancekit.llm.tokens import LETTERS, HashTable, Words, mix, powers, signed, word_runs
from stancekit.session import materialize

#: Lengths in bytes of the word beginnings that are features.
BEGINNINGS = (4, 5, 6)
#: Texts to fit on at most, and in how many of them a feature must occur.
SAMPLE_ROWS, LEAST_TEXTS = 12_000, 6
#: A feature enters the model if it is so many times as frequent in toxic texts,
#: and in so many standard deviations more of them than chance would give.
SIGN, SURPRISE = 12.0, 6.0
#: A text's grade follows from its features that are so many times as frequent in toxic texts.
ABUSIVE = 20.0
#: Strength of the absolute-value penalty that sets most weights to 0.
PENALTY = 4e-4


def features(words: Words, alphabet: np.ndarray = LETTERS) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature hash) of each word and word beginning, with repeats."""
    text = np.repeat(np.arange(len(words.first) - 1), words.counts())
    found, texts = [words.hash], [text]
    if len(words.hash):
        up, down = powers(len(words.data) + 1)
        running = np.concatenate((np.zeros(1, np.uint64), np.cumsum(alphabet[words.data] * up[: len(words.data)], dtype=np.uint64)))
        length = words.end - words.start
        for n in BEGINNINGS:
            long = np.flatnonzero(length > n)
            start = words.start[long]
            found.append(mix((running[start + n] - running[start]) * down[start] + np.uint64(n)))
            texts.append(text[long])
    return np.concatenate(texts), np.concatenate(found)


@dataclass
class SeverityModel:
    """Weights by feature and rising thresholds between grades."""

    table: HashTable
    weights: np.ndarray  # in the order of the table's members
    thresholds: np.ndarray

    def scores(self, words: Words) -> np.ndarray:
        texts, found = features(words)
        at, which = self.table.find(found)
        n = len(words.first) - 1
        once = np.unique(texts[at] * np.int64(len(self.weights)) + which)
        return np.bincount(once // len(self.weights), self.weights[once % len(self.weights)], minlength=n) if len(once) else np.zeros(n)

    def expected(self, scores: np.ndarray) -> np.ndarray:
        """Expected grade: the sum of the chances to lie above each threshold."""
        return (1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -50, 50)))).sum(1)


@dataclass
class Sample:
    """Labelled texts as the abusive features they hold: all that the model is fitted on."""

    toxic: np.ndarray  # 1 or 0 for each text
    row: np.ndarray  # text and feature of each spot, sorted by text
    feature: np.ndarray
    names: np.ndarray  # hash of each feature
    ratio: np.ndarray  # how many times as frequent each is in toxic texts as in the others
    bad: np.ndarray  # in how many toxic texts each occurs

    def grades(self) -> np.ndarray:
        """Grades 0, 1, 2 from yes/no labels.

        Toxic texts with more distinct abusive features than the median toxic
        text are severe (2), the others mild (1). A feature counts here when it
        is at least ABUSIVE times as frequent in toxic texts as in the others.
        """
        signs = np.bincount(self.row[self.ratio[self.feature] >= ABUSIVE], minlength=len(self.toxic))
        middle = np.median(signs[self.toxic > 0]) if (self.toxic > 0).any() else 0
        return np.where(self.toxic > 0, 1 + (signs > middle), 0)


def fit_severity(sample: Sample, grades: np.ndarray, steps: int = 150) -> SeverityModel:
    """Cumulative-link regression by accelerated proximal gradient steps."""
    expected = (sample.bad + 0.5) / sample.ratio
    signs = sample.bad - expected >= SURPRISE * np.sqrt(expected)
    row, feature, names = sample.row[signs[sample.feature]], (np.cumsum(signs) - 1)[sample.feature[signs[sample.feature]]], sample.names[signs]
    top, n = max(int(grades.max(initial=0)), 1), max(len(grades), 1)
    above = np.array([(grades >= k).mean() if len(grades) else 0 for k in range(1, top + 1)])
    start = np.clip(above, 0.5 / n, 1 - 0.5 / n)
    thresholds = np.maximum.accumulate(np.log(1 - start) - np.log(start)) + np.arange(top) * 1e-3
    size = int(signs.sum())
    weights = ahead = np.zeros(size)
    # A step length per feature: its curvature is at most half the sum, over
    # its texts, of the number of features in the text.
    width = np.bincount(row, minlength=n)
    curve = 0.5 * np.bincount(feature, width[row], minlength=size) / n + 1e-9
    pace = 1.0
    edges = np.concatenate(([-np.inf], thresholds, [np.inf]))
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -50, 50)))
    for _ in range(steps if size and len(grades) else 0):
        score = np.bincount(row, ahead[feature], minlength=n)
        low, high = sigmoid(edges[grades] - score), sigmoid(edges[grades + 1] - score)
        slope = 1 - low - high  # of minus the log-likelihood, by score
        step = np.bincount(feature, slope[row], minlength=size) / n
        moved = ahead - step / curve
        new = np.sign(moved) * np.maximum(np.abs(moved) - PENALTY / curve, 0)
        following = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = new + (pace - 1) / following * (new - weights)
        if ((ahead - new) * (weights - new)).sum() > 0:
            ahead, following = new, 1.0
        weights, pace = new, following
        likely = np.maximum(high - low, 1e-12)
        for k in range(top):
            push = (((grades == k) * high * (1 - high)) - ((grades == k + 1) * low * (1 - low))) / likely
            thresholds[k] += np.clip(push.mean() * 8, -0.2, 0.2)
        thresholds = np.maximum.accumulate(thresholds + np.arange(top) * 1e-6)
        edges = np.concatenate(([-np.inf], thresholds, [np.inf]))
    used = np.flatnonzero(weights)
    if not len(used):
        return SeverityModel(HashTable([0]), np.zeros(1), thresholds)
    return SeverityModel(HashTable(names[used]), weights[used], thresholds)


def sample_labelled(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic", rows: int = SAMPLE_ROWS) -> Sample:
    """Labelled texts to fit on: the first ``rows`` in a hash order of their keys, half of them toxic if there are enough.

    Features are cut and counted where the texts lie. Only those come here that
    occur in LEAST_TEXTS texts and are SIGN times as frequent in toxic ones.
    Of rows that share a key the one with the least text by hash is taken.
    """
    spark = docs.sparkSession
    marks = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg((F.max(label) > 0).cast("int").alias("_label"))
    order = F.xxhash64("_key", F.lit(3))
    chosen = marks.where("_label > 0").orderBy(order).limit(rows // 2).unionByName(marks.where("_label <= 0").orderBy(order).limit(rows - rows // 2))
    wanted = docs.where(F.length(text) > 0).select(F.col(key).alias("_id"), F.col(text).alias("_text"))
    found = wanted.join(F.broadcast(chosen), F.col("_id") == F.col("_key")).select(order.alias("row"), F.col("_label").alias("toxic"), "_text")

    def run(batches):
        for batch in batches:
            out = []
            for _, _, words in word_runs(batch.column(2), LETTERS):
                texts, hashes = features(words)
                at = np.lexsort((hashes, texts))
                texts, hashes = texts[at], hashes[at]
                new = np.concatenate(([True], (texts[1:] != texts[:-1]) | (hashes[1:] != hashes[:-1]))) if len(at) else np.zeros(0, bool)
                out += np.split(signed(hashes[new]), np.cumsum(np.bincount(texts[new], minlength=len(words.first) - 1))[:-1])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(out, pa.list_(pa.int64()))], names=["row", "toxic", "features"])

    texts = found.mapInArrow(run, "row long, toxic int, features array<long>")
    texts = materialize(texts.groupBy("row").agg(F.min(F.struct(F.xxhash64("features"), "toxic", "features")).alias("one")).select("row", "one.toxic", "one.features"), spark, "toxic-sample")
    rows_of = texts.select("row", "toxic").toArrow().sort_by("row")
    toxic, names = rows_of["toxic"].to_numpy(), rows_of["row"].to_numpy()
    spots = texts.select("row", "toxic", F.explode("features").alias("feature"))
    many, bad = F.count("*"), F.sum("toxic")
    share = (bad + 0.5) / max(int(toxic.sum()), 1) / ((many - bad + 0.5) / max(int((1 - toxic).sum()), 1))
    counts = spots.groupBy("feature").agg(many.alias("n"), bad.alias("bad"), share.alias("ratio"))
    # Each text has few abusive features, so their number is bounded by the sample's.
    counts = materialize(counts.where((F.col("n") >= min(LEAST_TEXTS, max(1, len(toxic) // 4))) & (F.col("ratio") >= SIGN)), spark, "toxic-features")
    signs = counts.select("feature", "bad", "ratio").toArrow()
    at = np.argsort(signs["feature"].to_numpy().view(np.uint64))
    hashes = signs["feature"].to_numpy().view(np.uint64)[at]
    held = spots.join(counts.select("feature"), "feature", "left_semi").select("row", "feature").toArrow()
    row, feature = np.searchsorted(names, held["row"].to_numpy()), np.searchsorted(hashes, held["feature"].to_numpy().view(np.uint64))
    order = np.lexsort((feature, row))
    return Sample(toxic, row[order], feature[order], hashes, signs["ratio"].to_numpy()[at], signs["bad"].to_numpy()[at])


def fit_from_labels(docs: DataFrame, labels: DataFrame, **options) -> SeverityModel:
    sample = sample_labelled(docs, labels, **options)
    return fit_severity(sample, sample.grades())


def grade_severity(docs: DataFrame, model: SeverityModel, text: str = "text", reject_at: float = 0.3) -> DataFrame:
    """Add severity (expected grade) and rejected (severity of ``reject_at`` or more).

    Whole texts are scored. Null and empty texts have no features; they get
    the severity of a text without abusive words and are kept. Rows are judged
    one by one; columns with the names of added ones are replaced.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        scores = np.concatenate([model.scores(w) for _, _, w in word_runs(texts, LETTERS)] or [np.zeros(0)])
        severity = np.where(scores > 0, model.expected(scores), np.minimum(model.expected(scores), 0.99 * reject_at))
        return [pa.array(severity), pa.array(severity >= reject_at)]

    return add_columns(docs, text, "severity double, rejected boolean", compute)
