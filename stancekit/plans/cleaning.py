"""Cleaning jobs over the raw corpora and the labelled corpus.

Each function takes a session and the folder holding the Parquet tables and
returns a DataFrame. The ``*_SQL`` constants state the same results in DuckDB
SQL over views named after the tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancekit.functions import text as T
from stancekit.operators import cleaning as C
from stancekit.session import materialize, read_table

WS = T.WS


def lexicon(spark: SparkSession, folder: str):
    """The noun lexicon, its exceptions and the stop list."""
    return (
        read_table(spark, folder, "noun_lemmas"),
        read_table(spark, folder, "lemma_exceptions"),
        read_table(spark, folder, "stop_words"),
    )


def cleaned_posts(spark: SparkSession, folder: str) -> DataFrame:
    """labelled_posts with ``preprocessed_text`` added (not yet written)."""
    nouns, exc, stops = lexicon(spark, folder)
    posts = read_table(spark, folder, "labelled_posts")
    return C.clean_corpus(posts, "text", "doc_id", nouns, exc, stops)


def clean_corpus(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Clean every labelled post, keep all columns, write the table, return it."""
    out = cleaned_posts(spark, folder).select(
        "doc_id", "source", "text", "label", "review_label", "preprocessed_text")
    if out_path is None:
        return materialize(out, spark, "clean_corpus")
    out.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def strip_emoji(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, "star_reviews")
    return df.select("review_id", T.strip_emoji(F.col("text")).alias("stripped"))


def strip_urls(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, "short_posts")
    return df.select("id", T.strip_urls(F.col("text")).alias("stripped"))


def strip_html(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, "polarity_reviews")
    return df.select("review", T.strip_html(F.col("review")).alias("stripped"))


def keep_letters(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, "polarity_reviews")
    return df.select("review", T.keep_letters(F.col("review")).alias("kept"))


def normalize_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, "forum_comments")
    return df.select("clean_comment", T.normalize_whitespace(F.col("clean_comment")).alias("normalized"))


def tokenize_words(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, "forum_comments")
    return df.select("clean_comment", T.tokenize_words(F.col("clean_comment")).alias("tokens"))


def lemmatize_corpus(spark: SparkSession, folder: str) -> DataFrame:
    nouns, exc, _ = lexicon(spark, folder)
    df = read_table(spark, folder, "forum_comments").select("clean_comment")
    words = df.withColumn("_words", T.split_whitespace(F.lower(F.col("clean_comment"))))
    out = C.lemmatize_words(words, "_words", "_lemmas", nouns, exc)
    return out.select("clean_comment", F.array_join("_lemmas", " ").alias("lemmatized"))


def remove_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    _, _, stops = lexicon(spark, folder)
    df = read_table(spark, folder, "forum_comments").select("clean_comment")
    words = df.withColumn("_words", T.split_whitespace(F.col("clean_comment")))
    out = C.remove_stopwords(words, "_words", "_kept", stops)
    return out.select("clean_comment", F.array_join("_kept", " ").alias("kept"))


def lengths_of(cleaned: DataFrame, text_col: str = "text", clean_col: str = "preprocessed_text") -> DataFrame:
    """Word and character counts before and after cleaning, per row."""
    return cleaned.select(
        "doc_id",
        T.space_split_count(F.col(text_col)).alias("words_before"),
        T.code_points(F.col(text_col)).alias("chars_before"),
        T.space_split_count(F.col(clean_col)).alias("words_after"),
        T.code_points(F.col(clean_col)).alias("chars_after"),
    )


def reduction_of(lengths: DataFrame) -> DataFrame:
    """Share of characters and words removed by cleaning, in percent."""
    def pct(before, after):
        return F.try_divide((F.col(before) - F.col(after)).cast("double"), F.col(before).cast("double")) * 100.0
    return lengths.select(
        "doc_id",
        pct("chars_before", "chars_after").alias("char_reduction"),
        pct("words_before", "words_after").alias("word_reduction"),
    )


def text_lengths(spark: SparkSession, folder: str) -> DataFrame:
    return lengths_of(cleaned_posts(spark, folder))


def text_reduction(spark: SparkSession, folder: str) -> DataFrame:
    return reduction_of(lengths_of(cleaned_posts(spark, folder)))


# --- The same results as DuckDB SQL, for tests ------------------------------

SURFACE_SQL = (
    "lower(trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace("
    "coalesce({c}, ''), '" + T.EMOJI_PATTERN + "', '', 'g'), '" + T.URL_PATTERN + "', '', 'g'), '"
    + T.TAG_PATTERN + "', '', 'g'), '" + T.NON_LETTER_PATTERN + "', '', 'g'), '" + T.WS_RUN_PATTERN
    + "', ' ', 'g')))"
)

SPLIT_WORDS_SQL = (
    "flatten(list_transform(list_filter(regexp_split_to_array(lower(coalesce({c}, '')), '"
    + T.WS_RUN_PATTERN + "'), lambda x: x <> ''), lambda w: CASE WHEN w IN ('cannot', 'gimme', 'gonna', 'gotta', "
    "'lemme', 'wanna') THEN [substr(w, 1, 3), substr(w, 4)] ELSE [w] END))"
)

LEMMA_TABLE_SQL = """
nouns AS (SELECT DISTINCT lemma FROM noun_lemmas),
rules(rule, suffix, base) AS (VALUES (1, 's', ''), (2, 'ses', 's'), (3, 'ves', 'f'), (4, 'xes', 'x'),
    (5, 'zes', 'z'), (6, 'ches', 'ch'), (7, 'shes', 'sh'), (8, 'men', 'man'), (9, 'ies', 'y')),
exc AS (SELECT DISTINCT form, lemma FROM lemma_exceptions),
cands AS (
    SELECT lemma AS form, lemma, 0 AS rule FROM nouns
    UNION ALL
    SELECT substr(n.lemma, 1, length(n.lemma) - length(r.base)) || r.suffix AS form, n.lemma, r.rule
    FROM nouns n JOIN rules r ON ends_with(n.lemma, r.base)
    WHERE substr(n.lemma, 1, length(n.lemma) - length(r.base)) || r.suffix NOT IN (SELECT form FROM exc)
    UNION ALL
    SELECT form, lemma, 100 + dense_rank() OVER (PARTITION BY form ORDER BY lemma) FROM exc
    WHERE lemma IN (SELECT lemma FROM nouns)),
lem AS (SELECT form, first(lemma ORDER BY length(lemma), rule) AS lemma FROM cands GROUP BY form)
"""

CLEANED_CTE_SQL = (
    "WITH " + LEMMA_TABLE_SQL + """,
surf AS (SELECT *, """ + SURFACE_SQL.replace("{c}", "text") + """ AS _surface FROM labelled_posts),
toks AS (SELECT doc_id, flatten(list_transform(list_filter(string_split(_surface, ' '), lambda x: x <> ''),
    lambda w: CASE WHEN w IN ('cannot', 'gimme', 'gonna', 'gotta', 'lemme', 'wanna')
    THEN [substr(w, 1, 3), substr(w, 4)] ELSE [w] END)) AS words FROM surf),
flat AS (SELECT doc_id, unnest(words) AS word, unnest(generate_series(1, len(words))) AS pos FROM toks),
mapped AS (SELECT f.doc_id, f.pos, coalesce(l.lemma, f.word) AS word FROM flat f LEFT JOIN lem l ON f.word = l.form),
kept AS (SELECT * FROM mapped WHERE lower(word) NOT IN (SELECT word FROM stop_words)),
joined AS (SELECT doc_id, string_agg(word, ' ' ORDER BY pos) AS pt FROM kept GROUP BY doc_id),
cleaned AS (SELECT p.doc_id, p.source, p.text, p.label, p.review_label, coalesce(j.pt, '') AS preprocessed_text
    FROM labelled_posts p LEFT JOIN joined j USING (doc_id))
"""
)

CLEAN_CORPUS_SQL = CLEANED_CTE_SQL + "SELECT * FROM cleaned"

STRIP_EMOJI_SQL = (
    "SELECT review_id, regexp_replace(text, '" + T.EMOJI_PATTERN + "', '', 'g') AS stripped FROM star_reviews"
)
STRIP_URLS_SQL = "SELECT id, regexp_replace(text, '" + T.URL_PATTERN + "', '', 'g') AS stripped FROM short_posts"
STRIP_HTML_SQL = (
    "SELECT review, regexp_replace(review, '" + T.TAG_PATTERN + "', '', 'g') AS stripped FROM polarity_reviews"
)
KEEP_LETTERS_SQL = (
    "SELECT review, regexp_replace(review, '" + T.NON_LETTER_PATTERN + "', '', 'g') AS kept FROM polarity_reviews"
)
NORMALIZE_WHITESPACE_SQL = (
    "SELECT clean_comment, trim(regexp_replace(clean_comment, '" + T.WS_RUN_PATTERN
    + "', ' ', 'g')) AS normalized FROM forum_comments"
)
TOKENIZE_WORDS_SQL = "SELECT clean_comment, " + SPLIT_WORDS_SQL.replace("{c}", "clean_comment") + " AS tokens FROM forum_comments"

_WORD_LIST_SQL = "list_filter(regexp_split_to_array({c}, '" + T.WS_RUN_PATTERN + "'), lambda x: x <> '')"

LEMMATIZE_CORPUS_SQL = (
    "WITH " + LEMMA_TABLE_SQL + """,
r AS (SELECT row_number() OVER () AS rid, clean_comment,
    """ + _WORD_LIST_SQL.replace("{c}", "lower(coalesce(clean_comment, ''))") + """ AS words FROM forum_comments),
flat AS (SELECT rid, unnest(words) AS word, unnest(generate_series(1, len(words))) AS pos FROM r),
mapped AS (SELECT f.rid, f.pos, coalesce(l.lemma, f.word) AS word FROM flat f LEFT JOIN lem l ON f.word = l.form),
joined AS (SELECT rid, string_agg(word, ' ' ORDER BY pos) AS s FROM mapped GROUP BY rid)
SELECT r.clean_comment, coalesce(j.s, '') AS lemmatized FROM r LEFT JOIN joined j USING (rid)"""
)

REMOVE_STOPWORDS_SQL = (
    """WITH r AS (SELECT row_number() OVER () AS rid, clean_comment,
    """ + _WORD_LIST_SQL.replace("{c}", "coalesce(clean_comment, '')") + """ AS words FROM forum_comments),
flat AS (SELECT rid, unnest(words) AS word, unnest(generate_series(1, len(words))) AS pos FROM r),
kept AS (SELECT * FROM flat WHERE lower(word) NOT IN (SELECT word FROM stop_words)),
joined AS (SELECT rid, string_agg(word, ' ' ORDER BY pos) AS s FROM kept GROUP BY rid)
SELECT r.clean_comment, coalesce(j.s, '') AS kept FROM r LEFT JOIN joined j USING (rid)"""
)

LENGTHS_CTE_SQL = CLEANED_CTE_SQL + """,
lengths AS (SELECT doc_id,
    CAST(len(string_split(text, ' ')) AS INTEGER) AS words_before, CAST(length(text) AS INTEGER) AS chars_before,
    CAST(len(string_split(preprocessed_text, ' ')) AS INTEGER) AS words_after,
    CAST(length(preprocessed_text) AS INTEGER) AS chars_after FROM cleaned)
"""

TEXT_LENGTHS_SQL = LENGTHS_CTE_SQL + "SELECT * FROM lengths"

TEXT_REDUCTION_SQL = LENGTHS_CTE_SQL + """SELECT doc_id,
    CASE WHEN chars_before = 0 THEN NULL ELSE (chars_before - chars_after) / chars_before::DOUBLE * 100 END AS char_reduction,
    CASE WHEN words_before = 0 THEN NULL ELSE (words_before - words_after) / words_before::DOUBLE * 100 END AS word_reduction
FROM lengths"""
