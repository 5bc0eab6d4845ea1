"""Feature jobs over the training rows of the labelled corpus and the word vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancekit.functions import text as T
from stancekit.operators import features as X
from stancekit.operators import sampling as W
from stancekit.plans.corpus import TRAINING_ROWS_SQL, training_rows
from stancekit.session import materialize, read_table

DIM = 100


def stop_words(spark: SparkSession, folder: str) -> list[str]:
    return X.stop_list(read_table(spark, folder, "stop_words"))


def terms_of(rows: DataFrame, stops: list[str], text_col: str = "text") -> DataFrame:
    return rows.select("doc_id", X.ngram_terms_column(F.col(text_col), stops).alias("terms"))


def ngram_terms(spark: SparkSession, folder: str) -> DataFrame:
    return terms_of(training_rows(spark, folder), stop_words(spark, folder))


def tfidf_fit(spark: SparkSession, folder: str, max_terms: int = 30_000) -> DataFrame:
    return X.tfidf_fit(ngram_terms(spark, folder), max_terms)


def tfidf_transform(spark: SparkSession, folder: str, max_terms: int = 30_000) -> DataFrame:
    terms = ngram_terms(spark, folder)
    return X.tfidf_weights(terms, X.tfidf_fit(terms, max_terms), vocab_rows=max_terms)


def build_vocabulary(spark: SparkSession, folder: str, max_size: int = 50_000) -> DataFrame:
    return X.build_vocabulary(training_rows(spark, folder), "text", max_size)


def encode_sequences(spark: SparkSession, folder: str, max_length: int = 200, max_size: int = 50_000) -> DataFrame:
    rows = training_rows(spark, folder)
    return X.encode_sequences(rows, X.build_vocabulary(rows, "text", max_size), max_length=max_length,
                              vocab_rows=max_size)


def scan_word_vectors(spark: SparkSession, folder: str, dim: int = DIM) -> DataFrame:
    vectors, _ = X.scan_word_vectors(read_table(spark, folder, "word_vectors"), dim)
    return vectors


def word_vector_report(spark: SparkSession, folder: str, dim: int = DIM) -> DataFrame:
    return X.scan_word_vectors(read_table(spark, folder, "word_vectors"), dim)[1]


def embedding_table(spark: SparkSession, folder: str, dim: int = DIM) -> DataFrame:
    vocab = build_vocabulary(spark, folder)
    return X.embedding_matrix(vocab, scan_word_vectors(spark, folder, dim), dim)


def embedding_matrix(spark: SparkSession, folder: str, dim: int = DIM) -> DataFrame:
    return embedding_table(spark, folder, dim).select("token_id", "vector")


def embedding_coverage(spark: SparkSession, folder: str, dim: int = DIM) -> DataFrame:
    m = embedding_table(spark, folder, dim)
    return m.agg(F.count(F.lit(1)).alias("vocab_size"), F.count_if("found").alias("found")).withColumn(
        "coverage", F.col("found") / F.col("vocab_size"))


def embed_documents(spark: SparkSession, folder: str, dim: int = DIM, max_size: int = 50_000) -> DataFrame:
    rows = training_rows(spark, folder)
    vocab = X.build_vocabulary(rows, "text", max_size)
    return X.pooled_text_vectors(rows, vocab, scan_word_vectors(spark, folder, dim), dim=dim)


def training_batches(spark: SparkSession, folder: str, batch_size: int = 32, epochs: int = 2,
                     seed=42) -> DataFrame:
    """Seeded batches of word ids; all epochs draw from one stored encoding."""
    encoded = materialize(encode_sequences(spark, folder), spark, "encoded")
    return W.training_batches(encoded, batch_size, epochs, seed)


# --- The same results as DuckDB SQL, for tests ------------------------------

_TERMS_CTE = f"""WITH t AS ({TRAINING_ROWS_SQL}),
tok AS (SELECT doc_id, regexp_extract_all(lower(text), '{X.TERM_PATTERN}') AS toks FROM t),
flat AS (SELECT doc_id, unnest(toks) AS tok, unnest(generate_series(1, len(toks))) AS pos FROM tok),
kept AS (SELECT doc_id, list(tok ORDER BY pos) AS l FROM flat
    WHERE tok NOT IN (SELECT word FROM stop_words) GROUP BY doc_id),
terms AS (SELECT t.doc_id, coalesce(k.l || CASE WHEN len(k.l) >= 2 THEN
    list_transform(generate_series(1, len(k.l) - 1), lambda i: k.l[i] || ' ' || k.l[i + 1]) ELSE [] END,
    CAST([] AS VARCHAR[])) AS terms FROM t LEFT JOIN kept k USING (doc_id)),
n AS (SELECT count(*) AS n FROM t),
tf AS (SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, unnest(terms) AS term FROM terms) GROUP BY ALL),
st AS (SELECT term, sum(tf) AS count, count(*) AS df FROM tf GROUP BY term),
top AS (SELECT * FROM st ORDER BY count DESC, term LIMIT 30000),
vocab AS (SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_index, df,
    ln((1 + (SELECT n FROM n)) / (1 + df)) + 1 AS idf FROM top)
"""

NGRAM_TERMS_SQL = _TERMS_CTE + "SELECT doc_id, terms FROM terms"
TFIDF_FIT_SQL = _TERMS_CTE + "SELECT term, term_index, df, idf FROM vocab"
TFIDF_TRANSFORM_SQL = _TERMS_CTE + """, w AS (SELECT tf.doc_id, tf.term, tf.tf * v.idf AS w FROM tf JOIN vocab v USING (term))
SELECT doc_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY doc_id)) AS weight FROM w"""

_VOCAB_CTE = f"""WITH t AS ({TRAINING_ROWS_SQL}),
words AS (SELECT doc_id, list_filter(regexp_split_to_array(lower(text), '{T.WS_RUN_PATTERN}'), lambda x: x <> '') AS w FROM t),
cnt AS (SELECT word, count(*) AS n FROM (SELECT unnest(w) AS word FROM words) GROUP BY word),
top AS (SELECT word, CAST(row_number() OVER (ORDER BY n DESC, word) + 1 AS INTEGER) AS token_id FROM cnt
    ORDER BY n DESC, word LIMIT 49998),
vocab AS (SELECT '<PAD>' AS word, 0 AS token_id UNION ALL SELECT '<UNK>', 1 UNION ALL SELECT * FROM top),
vec AS (SELECT word, arg_max(vector, line_no) AS vector FROM word_vectors WHERE len(vector) = 100 GROUP BY word),
zeros AS (SELECT list_transform(range(100), lambda x: CAST(0.0 AS FLOAT)) AS z),
matrix AS (SELECT v.token_id, CASE WHEN v.token_id <= 1 OR w.vector IS NULL THEN (SELECT z FROM zeros)
    ELSE w.vector END AS vector, v.token_id > 1 AND w.vector IS NOT NULL AS found
    FROM vocab v LEFT JOIN vec w USING (word)),
seqflat AS (SELECT doc_id, unnest(w[1:200]) AS word, unnest(generate_series(1, len(w[1:200]))) AS pos FROM words),
seq AS (SELECT s.doc_id, list(coalesce(v.token_id, 1) ORDER BY s.pos) AS ids FROM seqflat s
    LEFT JOIN vocab v USING (word) GROUP BY s.doc_id),
sequences AS (SELECT t.doc_id, coalesce(s.ids, CAST([] AS INTEGER[])) AS token_ids FROM t LEFT JOIN seq s USING (doc_id))
"""

BUILD_VOCABULARY_SQL = _VOCAB_CTE + "SELECT word, token_id FROM vocab"
ENCODE_SEQUENCES_SQL = _VOCAB_CTE + "SELECT doc_id, token_ids FROM sequences"
SCAN_WORD_VECTORS_SQL = _VOCAB_CTE + "SELECT word, vector FROM vec"
EMBEDDING_MATRIX_SQL = _VOCAB_CTE + "SELECT token_id, vector FROM matrix"
EMBEDDING_COVERAGE_SQL = _VOCAB_CTE + """SELECT count(*) AS vocab_size, count(*) FILTER (WHERE found) AS found,
    count(*) FILTER (WHERE found) / count(*) AS coverage FROM matrix"""
EMBED_DOCUMENTS_SQL = _VOCAB_CTE + """,
ids AS (SELECT doc_id, unnest(token_ids) AS token_id FROM sequences),
dims AS (SELECT i.doc_id, unnest(m.vector) AS x, unnest(generate_series(1, 100)) AS d FROM ids i JOIN matrix m USING (token_id)),
avgs AS (SELECT doc_id, d, avg(CAST(x AS DOUBLE)) AS x FROM dims GROUP BY ALL),
docs AS (SELECT doc_id, list(x ORDER BY d) AS vector FROM avgs GROUP BY doc_id)
SELECT s.doc_id, coalesce(d.vector, list_transform(range(100), lambda x: 0.0)) AS vector
FROM sequences s LEFT JOIN docs d USING (doc_id)"""

WORD_VECTOR_REPORT_SQL = """SELECT
    (SELECT count(*) FROM word_vectors WHERE len(vector) <> 100) AS rejected_lines,
    (SELECT count(*) FROM (SELECT word FROM word_vectors WHERE len(vector) = 100
                           GROUP BY word HAVING count(DISTINCT vector) > 1)) AS conflicting_words"""
