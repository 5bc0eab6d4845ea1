"""Corpus likelihood of texts over all segmentations into subword pieces.

The pieces are those of an existing vocabulary; their chances come from the
training texts. A word's probability is the sum over every way to cut it into
pieces, which a forward recursion in log space adds up. Pieces never cross
white space, so a text's probability is the product over its words, and each
distinct word is worked out once for the whole corpus.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancekit.llm.tokens import LOWER, SPACED, HashTable, signed, word_hash, word_runs
from stancekit.session import materialize

#: Words whose values every task holds in memory (24 bytes each); all others
#: are looked up with a join.
FREQUENT = 400_000
SPACE = "▁"


def default_vocabulary() -> str:
    """The piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def count_words(docs: DataFrame) -> DataFrame:
    """Rows (word, trained, used): how often training texts and all texts hold each word.

    ``docs`` has the columns held_out and text.
    """

    def run(batches):
        for batch in batches:
            held_out = np.array(batch.column(0).to_pylist(), bool)
            for i, j, words in word_runs(batch.column(1), SPACED):
                if len(words.hash):
                    trains = np.repeat(~held_out[i:j], words.counts())
                    _, first, which = np.unique(words.hash, return_index=True, return_inverse=True)
                    used = np.bincount(which)
                    trained = np.bincount(which, trains).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(words.strings(first), pa.string()), pa.array(trained), pa.array(used)], names=["word", "trained", "used"])

    found = docs.select("held_out", "text").mapInArrow(run, "word string, trained long, used long")
    return found.groupBy("word").agg(F.sum("trained").alias("trained"), F.sum("used").alias("used"))


class Lattice:
    """Piece log10 probabilities and the forward recursion over a word's segmentations."""

    def __init__(self, pieces: dict[str, float], byte_scores: list[float]):
        self.pieces, self.bytes = pieces, byte_scores
        self.longest = max(map(len, pieces), default=1)

    def log10(self, word: str) -> float:
        """Log10 of the summed probability of all segmentations of ``word``.

        A character that is no piece of its own can be spelt in bytes, so
        every word has a probability.
        """
        text = SPACE + word
        best = [0.0]
        for j in range(1, len(text) + 1):
            last = text[j - 1]
            ways = [best[j - 1] + sum(self.bytes[b] for b in last.encode("utf-8", "replace"))]
            for i in range(max(0, j - self.longest), j):
                score = self.pieces.get(text[i:j])
                if score is not None:
                    ways.append(best[i] + score)
            top = max(ways)
            best.append(top if len(ways) == 1 else top + math.log10(sum([10.0 ** (w - top) for w in ways])))
        return best[-1]


def learn_pieces(words: DataFrame, vocabulary: str, texts: int) -> tuple[Lattice, float]:
    """Piece chances from the training words' own segmentations, add-one smoothed; and the end of text's."""
    from sentencepiece import SentencePieceProcessor

    with open(vocabulary, "rb") as f:
        model = f.read()

    def run(batches):
        splitter = SentencePieceProcessor(model_proto=model)
        counts = np.zeros(splitter.get_piece_size(), np.int64)
        for batch in batches:
            pieces = splitter.encode(batch.column(0).to_pylist(), num_threads=1)
            which = np.repeat(batch.column(1).to_numpy(), list(map(len, pieces)))
            counts += np.bincount(np.fromiter((p for w in pieces for p in w), np.int64, len(which)), which, len(counts)).astype(np.int64)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], names=["piece", "n"])

    splitter = SentencePieceProcessor(model_proto=model)
    size = splitter.get_piece_size()
    counts = np.ones(size)
    for r in words.where("trained > 0").select("word", "trained").mapInArrow(run, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n")).collect():
        counts[r["piece"]] += r["n"]
    scores = np.log10(counts / (counts.sum() + texts + 1)).tolist()
    names = [splitter.id_to_piece(i) for i in range(size)]
    spelt = {names[i]: scores[i] for i in range(size) if splitter.is_byte(i)}
    plain = {n: s for i, (n, s) in enumerate(zip(names, scores)) if not (splitter.is_byte(i) or splitter.is_control(i) or splitter.is_unknown(i))}
    return Lattice(plain, [spelt[f"<0x{b:02X}>"] for b in range(256)]), math.log10((texts + 1) / (counts.sum() + texts + 1))


def score_likelihood(docs: DataFrame, vocabulary: str, text: str = "text", key: str = "doc_id", folds: int = 7, held: int = 2, frequent: int = FREQUENT) -> DataFrame:
    """Rows (key, held_out, n_tokens, n_known, train_tokens, base_score, score).

    Texts whose crc32(key) modulo ``folds`` is ``held`` are held out of
    training; those with a null key are not. Tokens are the words, A-Z
    lower-cased, and one end per text. base_score adds the add-one smoothed
    log10 chances of the tokens, score is the log10 probability of the text by
    the piece lattice. Null and empty texts consist of their end. Each row
    gets a row; further columns of ``docs`` are not returned.
    """
    spark = docs.sparkSession
    held_out = F.coalesce(F.pmod(F.crc32(F.col(key).cast("string")), F.lit(folds)) == held, F.lit(False))
    rows = docs.select(F.col(key).alias("key"), held_out.alias("held_out"), F.col(text).alias("text"))
    words = materialize(count_words(rows), spark, "likelihood-words")
    sums = words.agg(F.sum("trained"), F.count(F.when(F.col("trained") > 0, 1))).first()
    texts = rows.where("not held_out").count()
    tokens, different = (sums[0] or 0) + texts, sums[1] + (texts > 0)
    total = math.log10(tokens + different + 1)
    lattice, end = learn_pieces(words, vocabulary, texts)

    def value(batches):
        for batch in batches:
            known = batch.column(0).to_pylist()
            hashes = signed(np.array([word_hash(w) for w in known], np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(hashes), batch.column(1), batch.column(2), pa.array([lattice.log10(w) for w in known], pa.float64())], names=["word", "trained", "used", "score"])

    values = materialize(words.mapInArrow(value, "word long, trained long, used long, score double"), spark, "likelihood-values")
    common = values.orderBy(F.desc("used"), "word").limit(frequent).select("word", "trained", "score").toArrow()
    hashes = common["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    shared = spark.sparkContext.broadcast((hashes[order], common["trained"].to_numpy()[order], common["score"].to_numpy()[order]))

    def score(batches):
        hashes, trained, scores = shared.value
        table, base = HashTable(hashes), np.log10(trained + 1.0)
        for batch in batches:
            parts = []
            for _, _, words in word_runs(batch.column(2), SPACED):
                n = len(words.first) - 1
                owner = np.repeat(np.arange(n), words.counts())
                at, which = table.find(words.hash)
                rare = np.ones(len(words.hash), bool)
                rare[at] = False
                left = signed(words.hash[rare])
                first = np.concatenate(([0], np.cumsum(np.bincount(owner[rare], minlength=n))))
                add = lambda x: np.bincount(owner[at], x[which], minlength=n)
                parts.append((words.counts(), add((trained > 0).astype(float)), add(base), add(scores), pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(left))))
            if parts:
                n_words, known, based, scored = (np.concatenate([p[k] for p in parts]) for k in range(4))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(3), pa.array(n_words.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(based), pa.array(scored), pa.concat_arrays([p[4] for p in parts])], names=["key", "held_out", "row", "n_words", "known", "based", "scored", "rare"])

    kind = dict(rows.dtypes)["key"]
    numbered = rows.withColumn("row", F.monotonically_increasing_id())
    partly = materialize(numbered.mapInArrow(score, f"key {kind}, held_out boolean, row long, n_words long, known long, based double, scored double, rare array<long>"), spark, "likelihood-texts")
    rest = partly.select("row", F.explode("rare").alias("word")).join(values, "word").groupBy("row").agg(
        F.count(F.when(F.col("trained") > 0, 1)).alias("known2"), F.sum(F.log10(F.col("trained") + 1.0)).alias("based2"), F.sum("score").alias("scored2"))
    whole = partly.drop("rare").join(rest, "row", "left")
    plus = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    n_tokens = F.col("n_words") + 1
    return whole.select(
        F.col("key").alias(key), "held_out", n_tokens.alias("n_tokens"), (plus("known", "known2") + int(texts > 0)).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (plus("based", "based2") + math.log10(texts + 1) - n_tokens * total).alias("base_score"), (plus("scored", "scored2") + end).alias("score"))
