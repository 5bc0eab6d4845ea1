"""Text features: n-gram terms, TF-IDF, word-id sequences and word vectors.

Every side table that is sent to the tasks (TF-IDF vocabulary, word ids, word
vectors) is capped by a size parameter of its own, so its size does not grow
with the corpus. Word ids and mean vectors are looked up in Arrow batches
where the text is, without an exchange.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer, SQLTransformer
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType
from pyspark.sql.window import Window

from stancekit.functions import text as T
from stancekit.functions.vectors import array_to_vector, vector_to_array
from stancekit.operators.ranking import most_frequent
from stancekit.session import BROADCAST_ROW_LIMIT, bounded_broadcast, materialize, scratch_path

# Maximal runs of two or more Unicode word characters (letters, digits, underscore).
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"
PAD, UNK = "<PAD>", "<UNK>"
MAX_STOP_WORDS = 100_000


def stop_list(stop_words: DataFrame | None, col: str = "word") -> list[str]:
    """The stop list as a Python list (a fixed word list, checked to be small)."""
    if stop_words is None:
        return []
    rows = stop_words.select(col).distinct().limit(MAX_STOP_WORDS + 1).collect()
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError("stop list too large to inline")
    return sorted(r[0] for r in rows if r[0] is not None)


def ngram_terms_column(text: Column, stops: list[str]) -> Column:
    """Lower-cased word tokens minus stop words, then adjacent pairs joined by a space."""
    tokens = F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)
    if stops:
        tokens = F.filter(tokens, lambda t: ~t.isin(stops))
    return _with_bigrams(tokens)


def _with_bigrams(tokens: Column) -> Column:
    """``tokens`` followed by its adjacent pairs.

    The token array is computed once and bound to a lambda variable (through
    a one-element array), so the bigram step indexes a value instead of
    re-evaluating the tokenising expression per position.
    """
    def unigrams_and_bigrams(t: Column) -> Column:
        n = F.size(t)
        bigrams = F.when(n >= 2, F.transform(
            F.sequence(F.lit(1), n - 1), lambda i: F.concat(F.get(t, i - 1), F.lit(" "), F.get(t, i))
        )).otherwise(F.array().cast("array<string>"))
        return F.concat(t, bigrams)

    return F.get(F.transform(F.array(tokens), unigrams_and_bigrams), 0)


def ngram_terms_sql(text_col: str, stops: list[str]) -> str:
    """The same expression as SQL text, for a stored ``SQLTransformer`` stage."""
    pattern = TERM_PATTERN.replace("\\", "\\\\")
    tokens = f"regexp_extract_all(lower({text_col}), '{pattern}', 0)"
    if stops:
        quoted = ", ".join("'" + s.replace("'", "\\'") + "'" for s in stops)
        tokens = f"filter({tokens}, t -> NOT t IN ({quoted}))"
    return (
        f"get(transform(array({tokens}), toks -> concat(toks, CASE WHEN size(toks) >= 2 THEN "
        f"transform(sequence(1, size(toks) - 1), i -> concat(get(toks, i - 1), ' ', get(toks, i))) "
        f"ELSE array() END)), 0)"
    )


def term_counts(df: DataFrame, key: str = "doc_id", terms_col: str = "terms") -> DataFrame:
    """(key, term, count) per row and term; rows must be partitioned by key."""
    # explode_outer (then dropping the null) stops Catalyst from copying the
    # whole term expression into an inferred "size > 0" filter below the scan.
    terms = df.select(key, F.explode_outer(terms_col).alias("term")).where(F.col("term").isNotNull())
    return terms.groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf"))


def term_statistics(df: DataFrame, terms_col: str = "terms", by: Sequence[str] = ()) -> DataFrame:
    """(term, count, df): occurrences of each term and the rows containing it, per ``by`` group if given."""
    return batch_counts(df, terms_col, by).groupBy(*by, "term").agg(
        F.sum("count").alias("count"), F.sum("df").alias("df"))


def batch_counts(df: DataFrame, terms_col: str = "terms", by: Sequence[str] = ()) -> DataFrame:
    """The counts of :func:`term_statistics` for each Arrow batch of rows on its own.

    Terms are counted where the texts are, so that only one row per term and
    batch is left to exchange and add up.
    """
    types = dict(df.dtypes)

    def run(batches):
        for batch in batches:
            lists = batch.column(batch.num_columns - 1)
            row = np.repeat(np.arange(len(lists)), np.diff(_list_offsets(lists)))
            terms = lists.flatten().dictionary_encode()
            known = terms.indices.is_valid().to_numpy(zero_copy_only=False)
            at = terms.indices.drop_null().to_numpy()
            size = max(len(terms.dictionary), 1)
            pairs, tf = np.unique(row[known] * size + at, return_counts=True)
            row, at = np.divmod(pairs, size)
            group, first = np.zeros(len(lists), np.int64), np.zeros(1, np.int64)
            for column in batch.columns[:-1]:
                codes = column.dictionary_encode(null_encoding="encode").indices.to_numpy()
                _, first, group = np.unique(group * len(lists) + codes, return_index=True, return_inverse=True)
            for g, example in enumerate(first):
                own = group[row] == g
                found = np.bincount(at[own], minlength=size)
                kept = np.flatnonzero(found)
                count = np.bincount(at[own], tf[own], size)[kept].astype(np.int64)
                same = [c.take(pa.array(np.full(len(kept), example))) for c in batch.columns[:-1]]
                yield pa.RecordBatch.from_arrays(
                    [*same, terms.dictionary.take(pa.array(kept)), pa.array(count), pa.array(found[kept])],
                    names=[*by, "term", "count", "df"])

    schema = ", ".join([*(f"`{c}` {types[c]}" for c in by), "term string, count long, df long"])
    return df.select(*by, terms_col).mapInArrow(run, schema)


def tfidf_fit(df: DataFrame, max_terms: int = 30_000, key: str = "doc_id", terms_col: str = "terms",
              rows: int | None = None) -> DataFrame:
    """The ``max_terms`` most frequent terms with smoothed idf.

    idf = ln((1 + N) / (1 + df)) + 1 over N rows. Ties in count go by term;
    ``term_index`` numbers the kept terms in term order.
    """
    spark = df.sparkSession
    obs = Observation(f"tfidf_rows_{uuid.uuid4().hex[:8]}")
    source = df if rows is not None else df.observe(obs, F.count(F.lit(1)).alias("n"))
    stats = term_statistics(source, terms_col)
    # All statistics are stored, and the same pass counts the input rows, so
    # the corpus is read once.
    stats = materialize(stats, spark, "tfidf_terms")
    return smoothed_idf(stats, rows if rows is not None else int(obs.get["n"]), max_terms)


def smoothed_idf(stats: DataFrame, rows: int, max_terms: int) -> DataFrame:
    """Vocabulary table of the ``max_terms`` most frequent terms of stored (term, count, df) rows."""
    # The window runs over at most max_terms rows.
    return most_frequent(stats, max_terms).select(
        "term", (F.row_number().over(Window.orderBy("term")) - 1).cast("int").alias("term_index"),
        F.col("df").cast("long"),
        (F.log((F.lit(1.0) + rows) / (F.lit(1.0) + F.col("df"))) + 1.0).alias("idf"),
    )


class TermCounts:
    """Term statistics of a corpus in parts, from which any one part can be left out.

    The corpus is counted once. What remains without a part is its count
    subtracted from the total, so each training side of a cross-validation
    gets its own vocabulary and idf without another pass over the texts.
    """

    def __init__(self, df: DataFrame, part_col: str, terms_col: str = "terms"):
        self.sizes = {r[part_col]: r["n"] for r in df.groupBy(part_col).agg(F.count(F.lit(1)).alias("n")).collect()}
        self.columns = {part: i for i, part in enumerate(self.sizes)}
        own = [F.sum(F.when(F.col(part_col) == part, F.col(c)).otherwise(0)).alias(f"{c}_{i}")
               for part, i in self.columns.items() for c in ("count", "df")]
        merged = batch_counts(df, terms_col, (part_col,)).groupBy("term").agg(
            F.sum("count").alias("count"), F.sum("df").alias("df"), *own)
        self.stats = materialize(merged, df.sparkSession, "part_terms")

    def without(self, part, max_terms: int = 30_000) -> DataFrame:
        """:func:`tfidf_fit` over all rows outside ``part``."""
        own = self.columns.get(part)
        rest = self.stats.select("term", *[
            (F.col(c) - (F.lit(0) if own is None else F.col(f"{c}_{own}"))).alias(c) for c in ("count", "df")]).where("count > 0")
        return smoothed_idf(rest, sum(n for p, n in self.sizes.items() if p != part), max_terms)


def tfidf_weights(df: DataFrame, vocab: DataFrame, key: str = "doc_id", terms_col: str = "terms",
                  vocab_rows: int | None = None, table_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Long form (key, term, weight): count * idf, L2-normalised per row.

    The vocabulary travels to the tasks. Each text becomes an array of small
    numbers there; only these are exchanged, so that rows with the same key
    count as one text, and a task never holds counts of more than one batch of
    texts. A vocabulary of more than ``table_limit`` terms is joined instead.
    """
    if (vocab.count() if vocab_rows is None else vocab_rows) > table_limit:
        per_doc = term_counts(df.repartition(key), key, terms_col)
        w = per_doc.join(vocab.select("term", "idf"), "term").select(key, "term", (F.col("tf") * F.col("idf")).alias("w"))
        norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy(key)))
        return w.select(key, "term", (F.col("w") / norm).alias("weight"))
    table = vocab.select("term", "idf").toArrow()
    names, idf = table["term"].combine_chunks(), table["idf"].to_numpy()
    key_type = f"`{key}` {dict(df.dtypes)[key]}"

    def number(batches):
        for batch in batches:
            lists = batch.column(1)
            at = pc.index_in(lists.flatten(), value_set=names)
            known = at.is_valid()
            ends = np.concatenate(([0], np.cumsum(known.to_numpy(zero_copy_only=False))))[_list_offsets(lists)]
            found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), at.filter(known))
            yield pa.RecordBatch.from_arrays([batch.column(0), found], names=[key, "_at"])

    def weigh(batches):
        for batch in batches:
            lists = batch.column(1)
            row = np.repeat(np.arange(len(lists)), np.diff(_list_offsets(lists)))
            row, at, w = _weights(row, lists.flatten().to_numpy(), idf, len(lists))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), names.take(pa.array(at)), pa.array(w)],
                                             names=[key, "term", "weight"])

    numbered = df.select(key, terms_col).mapInArrow(number, f"{key_type}, _at array<int>").where(F.size("_at") > 0)
    texts = numbered.groupBy(key).agg(F.flatten(F.collect_list("_at")).alias("_at"))
    return texts.mapInArrow(weigh, f"{key_type}, term string, weight double")


def _weights(row: np.ndarray, at: np.ndarray, idf: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and weight of each distinct term of a row, in that order, from all occurrences (row, term)."""
    pairs, tf = np.unique(row * len(idf) + at, return_counts=True)
    row, at = np.divmod(pairs, max(len(idf), 1))
    w = tf * idf[at]
    return row, at, w / np.sqrt(np.bincount(row, w * w, rows))[row]


def tfidf_batches(terms: list[str], idf: list[float]):
    """A function for ``mapInArrow`` that turns a first column of terms into the vectors of :func:`tfidf_of_terms`.

    Vectors are the three columns size, indices and values; other columns follow as they are.
    """
    names, idf = pa.array(terms, pa.string()), np.array(idf)

    def run(batches):
        for batch in batches:
            lists = batch.column(0)
            row = np.repeat(np.arange(len(lists)), np.diff(_list_offsets(lists)))
            at = pc.index_in(lists.flatten(), value_set=names)
            known = at.is_valid().to_numpy(zero_copy_only=False)
            row, at, w = _weights(row[known], at.drop_null().to_numpy(), idf, len(lists))
            ends = pa.array(np.searchsorted(row, np.arange(len(lists) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(lists), len(names), np.int32)), pa.ListArray.from_arrays(ends, pa.array(at, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(w)), *batch.columns[1:]],
                names=["size", "indices", "values", *batch.schema.names[1:]])

    return run


def vocabulary_lists(vocab: DataFrame) -> tuple[list[str], list[float]]:
    """Terms and idf in index order (at most max_terms values)."""
    rows = vocab.orderBy("term_index").select("term", "idf").collect()
    return [r["term"] for r in rows], [float(r["idf"]) for r in rows]


def tfidf_of_terms(terms: list[str], idf: list[float], terms_col: str = "_terms",
                   features_col: str = "features") -> PipelineModel:
    """A fitted pipeline from a column of terms to L2-normalised TF-IDF vectors."""
    return PipelineModel(stages=[
        CountVectorizerModel.from_vocabulary(terms, inputCol=terms_col, outputCol="_tf"),
        ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol="_tf", outputCol="_tfidf"),
        Normalizer(p=2.0, inputCol="_tfidf", outputCol=features_col),
    ])


def tfidf_pipeline(terms: list[str], idf: list[float], text_col: str, stops: list[str],
                   features_col: str = "features") -> PipelineModel:
    """A fitted pipeline from text to L2-normalised TF-IDF vectors."""
    split = SQLTransformer(statement=f"SELECT *, {ngram_terms_sql(text_col, stops)} AS _terms FROM __THIS__")
    return PipelineModel(stages=[split, *tfidf_of_terms(terms, idf, "_terms", features_col).stages])


def build_vocabulary(df: DataFrame, text_col: str = "text", max_size: int = 50_000) -> DataFrame:
    """<PAD> 0, <UNK> 1, then the max_size - 2 most frequent lower-cased words."""
    words = df.select(F.explode(T.split_whitespace(F.lower(F.col(text_col)))).alias("word"))
    spark = df.sparkSession
    counts = materialize(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")), spark, "word_counts")
    # The window runs over at most max_size rows.
    ids = most_frequent(counts, max_size - 2, "n", "word").select(
        "word", (F.row_number().over(Window.orderBy(F.desc("n"), F.asc("word"))) + 1).cast("int").alias("token_id"))
    reserved = spark.createDataFrame([(PAD, 0), (UNK, 1)], "word string, token_id int")
    return reserved.unionByName(ids)


def lookup_arrays(df: DataFrame, key: str, array_col: str, out_col: str, table: DataFrame,
                  from_col: str, to_col: str, default, table_rows: int | None = None) -> DataFrame:
    """Map every element of an array column through a broadcast lookup table.

    Missing elements take ``default``; order is kept; empty arrays stay empty.
    ``df`` must be unique on ``key``.
    """
    df = df.repartition(key)
    # posexplode_outer keeps a row (null position) for an empty or null array,
    # and collect_list skips the null struct, so every key survives the regroup.
    items = df.select(key, F.posexplode_outer(array_col).alias("_pos", "_item"))
    t = bounded_broadcast(table.select(F.col(from_col).alias("_item"), F.col(to_col).alias("_to")), rows=table_rows)
    mapped = items.join(t, "_item", "left").select(
        key, "_pos", F.when(F.col("_pos").isNotNull(), F.coalesce("_to", F.lit(default))).alias("_to"))
    entry = F.when(F.col("_pos").isNotNull(), F.struct("_pos", "_to"))
    regrouped = mapped.groupBy(key).agg(
        F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["_to"]).alias(out_col))
    if set(df.columns) == {key, array_col}:
        return regrouped
    # Other columns come back through a merge join: both sides are partitioned
    # on key, so it adds no exchange and never broadcasts on a size estimate.
    return df.join(regrouped.hint("merge"), key, "left")


def _list_offsets(lists: pa.Array) -> np.ndarray:
    """Where each list of an array starts and ends in its flattened values; null counts as empty."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def encode_sequences(df: DataFrame, vocab: DataFrame, text_col: str = "text", key: str = "doc_id",
                     max_length: int = 200, vocab_rows: int | None = None,
                     table_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """First ``max_length`` lower-cased words as ids; unknown words are 1.

    The vocabulary travels to the tasks, which look up whole Arrow batches of
    words, so no row is exploded or exchanged. A vocabulary of more than
    ``table_limit`` words is joined instead.
    """
    words = df.select(key, F.slice(T.split_whitespace(F.lower(F.col(text_col))), 1, max_length).alias("_w"))
    if (vocab.count() if vocab_rows is None else vocab_rows) > table_limit:
        out = lookup_arrays(words, key, "_w", "token_ids", vocab, "word", "token_id", 1, vocab_rows)
        return out.select(key, F.col("token_ids").cast("array<int>"))
    table = vocab.select("word", F.col("token_id").cast("int")).toArrow()
    names, ids = table["word"].combine_chunks(), np.append(table["token_id"].to_numpy(), 1).astype(np.int32)

    def run(batches):
        for batch in batches:
            lists = batch.column(1)
            at = pc.fill_null(pc.index_in(lists.flatten(), value_set=names), len(names)).to_numpy(zero_copy_only=False)
            found = pa.ListArray.from_arrays(pa.array(_list_offsets(lists), pa.int32()), pa.array(ids[at]))
            yield pa.RecordBatch.from_arrays([batch.column(0), found], names=[key, "token_ids"])

    return words.mapInArrow(run, f"`{key}` {dict(df.dtypes)[key]}, token_ids array<int>")


def scan_word_vectors(raw: DataFrame, dim: int = 100) -> tuple[DataFrame, DataFrame]:
    """One vector per word: the latest line of full length wins.

    Returns the vectors (``word``, ``vector``) and a one-row report with the
    number of lines of another length and of words with conflicting vectors.
    """
    full = raw.where(F.size("vector") == dim)
    best = full.groupBy("word").agg(F.max_by("vector", "line_no").alias("vector"))
    vectors = best.select("word", F.col("vector").cast("array<float>"))
    per_word = raw.groupBy("word").agg(
        F.count_if(F.size("vector") != dim).alias("_bad"),
        F.count_distinct(F.when(F.size("vector") == dim, F.col("vector").cast("string"))).alias("_variants"))
    report = per_word.agg(
        F.coalesce(F.sum("_bad"), F.lit(0)).cast("long").alias("rejected_lines"),
        F.count_if(F.col("_variants") > 1).alias("conflicting_words"))
    return vectors, report


def read_word_vector_text(spark, path: str) -> DataFrame:
    """Parse 'word v1 ... vD' lines into (line_no, word, vector).

    ``line_no`` rises with the position in the file (it orders lines so that
    the last line of a repeated word wins); it is not a dense line count.
    """
    lines = spark.read.text(path).select(F.monotonically_increasing_id().alias("line_no"),
                                         F.trim(F.col("value")).alias("line"))
    parts = F.split(F.col("line"), " ")
    return lines.where(F.col("line") != "").select(
        "line_no", F.get(parts, 0).alias("word"),
        F.transform(F.slice(parts, 2, 1 << 20), lambda x: x.cast("float")).alias("vector"))


def embedding_matrix(vocab: DataFrame, vectors: DataFrame, dim: int = 100) -> DataFrame:
    """A vector per vocabulary id; zeros for the reserved ids and uncovered words."""
    zeros = F.array_repeat(F.lit(0.0).cast("float"), dim)
    joined = vocab.join(vectors, "word", "left")
    reserved = F.col("token_id") <= 1
    return joined.select(
        "token_id", F.when(reserved | F.col("vector").isNull(), zeros).otherwise(F.col("vector")).alias("vector"),
        (~reserved & F.col("vector").isNotNull()).alias("found"))


def embed_documents(sequences: DataFrame, matrix: DataFrame, dim: int = 100, key: str = "doc_id",
                    matrix_rows: int | None = None) -> DataFrame:
    """Mean of the id vectors of each row (unknown ids count as zero vectors)."""
    seq = sequences.repartition(key)
    ids = seq.select(key, F.explode("token_ids").alias("token_id"))
    m = bounded_broadcast(matrix.select("token_id", array_to_vector(F.col("vector")).alias("v")), rows=matrix_rows)
    means = ids.join(m, "token_id").groupBy(key).agg(Summarizer.mean(F.col("v")).alias("v"))
    out = seq.select(key).join(means, key, "left")
    zeros = F.array_repeat(F.lit(0.0), dim)
    # vector_to_array rejects null, so rows without tokens take the zero branch.
    return out.select(key, F.when(F.col("v").isNull(), zeros).otherwise(vector_to_array(F.col("v"))).alias("vector"))


#: Words whose vectors are summed at a time, which bounds a task's memory at any length of text.
WORDS_AT_ONCE = 20_000


def covered_words(vocab: DataFrame, vectors: DataFrame) -> DataFrame:
    """(word, vector) of the vocabulary's words that have a vector: at most as many rows as the vocabulary."""
    return vocab.where(F.col("token_id") > 1).join(vectors, "word").select("word", "vector")


def mean_word_vectors(df: DataFrame, words_col: str, table: DataFrame, out_col: str = "vector",
                      dim: int = 100) -> DataFrame:
    """Replace a column of word arrays by the mean of the words' vectors.

    ``table`` (word, vector) is a vocabulary of bounded size; it travels to
    the tasks. Words outside it count as zero vectors, and a text without
    words gets zeros. Sums run in word order, so equal texts get equal vectors.
    """
    found = table.select("word", "vector").toArrow()
    names = found["word"].combine_chunks()
    vectors = np.zeros((len(names) + 1, dim), np.float32)
    if len(names):
        vectors[:-1] = found["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
    keep = [i for i, c in enumerate(df.columns) if c != words_col]
    source = df.select(*[df[df.columns[i]] for i in keep], words_col)
    schema = StructType([df.schema[i] for i in keep] + [StructField(out_col, ArrayType(DoubleType()))])

    def run(batches):
        for batch in batches:
            lists = batch.column(batch.num_columns - 1)
            ends = _list_offsets(lists)
            at = pc.fill_null(pc.index_in(lists.flatten(), value_set=names), len(names)).to_numpy(zero_copy_only=False)
            sums = np.zeros((len(lists), dim))
            for i in range(len(lists)):
                for start in range(ends[i], ends[i + 1], WORDS_AT_ONCE):
                    sums[i] += vectors[at[start:min(start + WORDS_AT_ONCE, ends[i + 1])]].sum(0, dtype=np.float64)
            sums /= np.maximum(np.diff(ends), 1)[:, None]
            flat = pa.ListArray.from_arrays(pa.array(np.arange(len(lists) + 1) * dim, pa.int32()), pa.array(sums.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], flat], names=schema.names)

    return source.mapInArrow(run, schema)


def pooled_text_vectors(df: DataFrame, vocab: DataFrame, vectors: DataFrame, text_col: str = "text",
                        key: str = "doc_id", max_length: int | None = 200, dim: int = 100,
                        passthrough: tuple[str, ...] = ()) -> DataFrame:
    """Mean word vector of each text's first ``max_length`` lower-cased words; None takes them all.

    Equal to :func:`embed_documents` over :func:`encode_sequences`: unknown
    and uncovered words are zero vectors and still count in the mean.
    """
    words = T.split_whitespace(F.lower(F.col(text_col)))
    words = words if max_length is None else F.slice(words, 1, max_length)
    rows = df.select(key, *passthrough, words.alias("_w"))
    return mean_word_vectors(rows, "_w", covered_words(vocab, vectors), "vector", dim)
