"""Ranked search over all documents for a table of queries.

Each task indexes its documents in runs: posting lists of the queried terms, in
blocks of neighbouring documents, with the highest score of every list and of
every block. Lists whose bounds together can't reach a query's top list are not
essential: a document that stands in no other list is never looked at, and one
that does is dropped as soon as the maxima of the remaining blocks can't lift it
into the top list, before those blocks are unpacked. Each task returns its best
documents, and the best of these are the result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stancekit.llm.tokens import LETTERS, HashTable, Words, signed, word_runs
from stancekit.session import materialize

#: Documents of one block, and of one run that a task indexes and searches at a time.
BLOCK, RUN = 512, 16_384
#: Query terms that are sent to the tasks at once. More queries are searched in several passes.
TERMS_AT_ONCE = 1_000_000
#: Stands for a document without a key: it comes last among equals.
NO_KEY = 2**63 - 1


def query_terms(queries: DataFrame, key: str, text: str) -> DataFrame:
    """Rows (item, terms): the distinct term hashes of each query key."""

    def run(batches):
        for batch in batches:
            terms = [signed(np.unique(words.hash[a:b])) for _, _, words in word_runs(batch.column(1), LETTERS)
                     for a, b in zip(words.first[:-1], words.first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(terms, pa.list_(pa.int64()))], names=["item", "terms"])

    rows = queries.select(F.col(key).alias("item"), F.col(text).alias("text"))
    rows = rows.mapInArrow(run, f"item {dict(rows.dtypes)['item']}, terms array<long>")
    return rows.groupBy("item").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))


def _postings(words: Words, table: HashTable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(term, text, occurrences) of the queried terms, sorted by term and text."""
    texts = len(words.first) - 1
    at, term = table.find(words.hash)
    both, many = np.unique(term * np.int64(texts) + np.searchsorted(words.first, at, side="right") - 1, return_counts=True)
    return both // texts, both % texts, many


@dataclass
class Statistics:
    """What scores need to know of the whole corpus."""

    documents: int  # with a term at least
    length: int  # terms of all documents, with repeats
    weights: np.ndarray  # of the queried terms

    def scores(self, weight, many: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Score of a term by its weight, its occurrences and the document's length, in whole numbers."""
        share = 10 + 90 * length * self.documents // self.length
        return weight * (1_000_000_000 * many // (1000 * many + 8 * share))


def corpus_statistics(docs: DataFrame, table: HashTable) -> Statistics:
    """One pass over the texts; each task sends one row per queried term."""
    size = len(table.members)

    def run(batches):
        found = np.zeros(size + 2, np.int64)
        for batch in batches:
            for _, _, words in word_runs(batch.column(1), LETTERS):
                found[:size] += np.bincount(_postings(words, table)[0], minlength=size)
                found[size:] += (words.counts() > 0).sum(), len(words.hash)
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], names=["term", "n"])

    counts = np.zeros(size + 2, np.int64)
    sums = docs.mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts[sums["term"].to_numpy()] = sums["n"].to_numpy()
    documents, length = counts[size:].tolist()
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in counts[:size].tolist()]
    return Statistics(documents, length, np.array(weights, np.int64))


class Index:
    """Packed posting lists of a run of documents, with the score bounds of lists and blocks."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, many: np.ndarray, lengths: np.ndarray, corpus: Statistics):
        """The postings come sorted by term and document; ``lengths`` holds the terms of each document."""
        self.corpus, self.lengths = corpus, lengths
        blocks = len(lengths) // BLOCK + 1
        place = term * blocks + doc // BLOCK
        first = np.flatnonzero(np.diff(place, prepend=-1))
        self.start = np.append(first, len(place))
        # Gaps between the documents of a block are less than BLOCK.
        self.gaps = np.diff(doc, prepend=0)
        self.gaps[first] = doc[first] % BLOCK
        self.gaps = self.gaps.astype(np.uint16)
        self.many = many.astype(np.min_scalar_type(int(many.max(initial=0))))
        scores = corpus.scores(corpus.weights[term], many, lengths[doc])
        most = np.maximum.reduceat(scores, first) if len(first) else scores
        self.terms, own = np.unique(place[first] // blocks, return_inverse=True)
        #: For each list (row) and block: the highest score, and which packed block it is.
        self.most = np.zeros((len(self.terms), blocks), np.int64)
        self.packed = np.zeros((len(self.terms), blocks), np.int64)
        self.most[own, place[first] % blocks] = most
        self.packed[own, place[first] % blocks] = np.arange(len(first))
        self.bounds = self.most.max(1, initial=0)

    def unpack(self, row: int, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a list's block, counted from the block's first, and their scores."""
        a, b = self.start[self.packed[row, block]:][:2]
        docs = np.cumsum(self.gaps[a:b], dtype=np.int64)
        return docs, self.corpus.scores(self.corpus.weights[self.terms[row]], self.many[a:b].astype(np.int64), self.lengths[block * BLOCK + docs])

    def search(self, terms: np.ndarray, keys: np.ndarray, best: "Best") -> None:
        """Offer ``best`` every document that may enter it."""
        at = np.searchsorted(self.terms, terms)
        at = at[(at < len(self.terms)) & (self.terms[np.minimum(at, len(self.terms) - 1)] == terms)] if len(self.terms) else at[:0]
        rows = at[np.argsort(self.bounds[at], kind="stable")]
        together = np.cumsum(self.bounds[rows])
        for block in range(self.most.shape[1]):
            least = best.least()
            essential = int(np.searchsorted(together, least))
            most = self.most[rows, block]
            reach = np.cumsum(most)
            if essential == len(rows) or reach[-1] < least:
                continue
            scores = np.zeros(BLOCK, np.int64)
            for i in range(essential, len(rows)):
                if most[i]:
                    docs, found = self.unpack(rows[i], block)
                    scores[docs] += found
            open_docs = np.flatnonzero(scores)
            for i in range(essential - 1, -1, -1):
                open_docs = open_docs[scores[open_docs] + reach[i] >= least]
                if not len(open_docs):
                    break
                if most[i]:
                    docs, found = self.unpack(rows[i], block)
                    scores[docs] += found
            open_docs = open_docs[scores[open_docs] >= least]
            if len(open_docs):
                best.offer(scores[open_docs], keys[block * BLOCK + open_docs])


class Best:
    """The ``size`` highest scores so far; of equal ones those with the lower keys."""

    def __init__(self, size: int):
        self.size, self.scores, self.keys = size, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """The score that a further document needs."""
        return int(self.scores[-1]) if len(self.scores) == self.size else 1

    def offer(self, scores: np.ndarray, keys: np.ndarray) -> None:
        scores, keys = np.append(self.scores, scores), np.append(self.keys, keys)
        order = np.lexsort((keys, -scores))[:self.size]
        self.scores, self.keys = scores[order], keys[order]


def _search_tasks(docs: DataFrame, terms: list[np.ndarray], table: HashTable, corpus: Statistics, size: int) -> DataFrame:
    """Rows (query, key, score): the best documents of each task."""

    def run(batches):
        best = [Best(size) for _ in terms]
        waiting, many = [], 0

        def search():
            nonlocal waiting, many
            if waiting:
                at = np.concatenate(([0], np.cumsum([len(w[0]) for w in waiting])))
                keys, lengths, term, doc, count = (np.concatenate(c) for c in zip(*[
                    (k, n, t, d + a, c) for a, (k, n, t, d, c) in zip(at, waiting)]))
                order = np.argsort(term, kind="stable")  # runs are in document order already
                index = Index(term[order], doc[order], count[order], lengths, corpus)
                for query, top in zip(terms, best):
                    index.search(query, keys, top)
            waiting, many = [], 0

        for batch in batches:
            keys = batch.column(0).fill_null(NO_KEY).to_numpy(zero_copy_only=False)
            for i, j, words in word_runs(batch.column(1), LETTERS):
                waiting.append((keys[i:j], words.counts(), *_postings(words, table)))
                many += j - i
                if many >= RUN:
                    search()
        search()
        query = np.repeat(np.arange(len(best)), [len(b.keys) for b in best])
        columns = [np.concatenate([getattr(b, c) for b in best]) if best else np.zeros(0, np.int64) for c in ("keys", "scores")]
        yield pa.RecordBatch.from_arrays([pa.array(query), *map(pa.array, columns)], names=["query", "key", "score"])

    return docs.mapInArrow(run, "query long, key long, score long")


def top_documents(docs: DataFrame, queries: DataFrame, size: int = 10, doc_key: str = "doc_id", doc_text: str = "text", query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``size`` best documents for each query: the query's key, rank, the document's key and score.

    Terms are runs of ASCII letters and digits and of all characters beyond
    ASCII; A-Z count as a-z. A rare term weighs more, and its repeats count less
    the more there are and the longer the document is. Scores are whole numbers,
    so results don't depend on partitions; documents with equal scores go by
    their keys. Document keys are numbers; a null key comes last among equals.
    Queries with equal keys are one query with the terms of all. Null and empty
    texts hold no terms: such documents are never found, such queries find
    nothing. Other columns are not read.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_key).cast("long"), doc_text)
    items = materialize(query_terms(queries, query_key, query_text), spark, "query-terms").where(F.size("terms") > 0)
    passes = (items.agg(F.sum(F.size("terms"))).first()[0] or 0) // TERMS_AT_ONCE + 1
    found = None
    for number in range(passes):
        some = items.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == number).toArrow()
        hashes = [t.values.to_numpy().view(np.uint64) for t in some["terms"]]
        table = HashTable(np.concatenate(hashes) if hashes else [])
        corpus = corpus_statistics(docs, table)
        terms = [np.searchsorted(table.members, np.sort(h)) for h in hashes]
        names = spark.createDataFrame(some.select(["item"]).append_column("query", pa.array(np.arange(len(some)))))
        tops = _search_tasks(docs, terms, table, corpus, size).join(F.broadcast(names), "query")
        found = tops if found is None else found.unionByName(tops)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "key"))
    key = F.when(F.col("key") != NO_KEY, F.col("key"))
    return found.withColumn("rank", rank).where(F.col("rank") <= size).select(
        F.col("item").alias(query_key), F.col("rank").cast("int"), key.alias(doc_key), "score")


#: The same ranking for doc_id and item_id, as DuckDB SQL.
TOP_DOCUMENTS_SQL = r"""WITH
terms AS (SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents),
asked AS (SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
lengths AS (SELECT doc_id, count(*) AS n FROM terms GROUP BY doc_id),
whole AS (SELECT count(*) AS docs, CAST(sum(n) AS BIGINT) AS length FROM lengths),
counts AS (SELECT doc_id, term, count(*) AS tf FROM terms WHERE term IN (SELECT term FROM asked) GROUP BY ALL),
weights AS (SELECT term, CAST(floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
    FROM counts, whole GROUP BY term, docs),
scores AS (SELECT item_id, doc_id, CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // length)))) AS BIGINT) AS score
    FROM asked JOIN counts USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), whole GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank FROM scores WHERE score > 0)
SELECT item_id, rank, doc_id, score FROM ranked WHERE rank <= 10"""
