"""Filters, label recoding and label profiles over the labelled corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stancekit.functions import labels as L
from stancekit.functions import text as T
from stancekit.session import read_table, spread

POST_COLUMNS = ["doc_id", "source", "text", "label", "review_label"]


def prepare_rows(df: DataFrame, text_col: str = "text", label_col: str = "review_label") -> DataFrame:
    """Fail on a missing column; keep non-blank text with a known class."""
    missing = [c for c in (text_col, label_col) if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks required column(s): {', '.join(missing)}")
    return df.where(T.is_nonblank(F.col(text_col)) & L.is_valid_class(F.col(label_col)))


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared rows, spread over the cores when the table arrives in fewer splits."""
    return spread(prepare_rows(read_table(spark, folder, "labelled_posts")))


def prepare_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    return training_rows(spark, folder).select(*POST_COLUMNS)


def drop_missing(spark: SparkSession, folder: str, subset: list[str] | None = None) -> DataFrame:
    return read_table(spark, folder, "labelled_posts").na.drop(how="any", subset=subset)


def filter_valid_labels(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, "labelled_posts")
    return df.where(L.is_valid_class(F.col("review_label")))


def filter_nonblank(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, "short_posts")
    return df.where(T.is_nonblank(F.col("text")))


def filter_min_length(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    df = read_table(spark, folder, "labelled_posts")
    return df.where(F.length("text") > n)


def encode_labels(spark: SparkSession, folder: str, drop_unknown: bool = False) -> DataFrame:
    df = read_table(spark, folder, "labelled_posts")
    out = df.select("doc_id", L.encode_class(F.col("review_label")).alias("class_id"))
    return out.where(F.col("class_id") >= 0) if drop_unknown else out


def decode_labels(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, "labelled_posts")
    return df.select(
        "doc_id", L.class_name(F.col("review_label")).alias("review_name"),
        L.polarity_name(F.col("label")).alias("label_name"))


def head_rows(spark: SparkSession, folder: str, n: int = 5, scan_first: int | None = None,
              min_length: int = 10) -> DataFrame:
    """The n rows with the smallest doc_id (a top-k, not a full sort).

    With ``scan_first`` = m, only the first m rows by doc_id are considered,
    and of those only rows with a label and text longer than ``min_length``.
    """
    df = read_table(spark, folder, "labelled_posts")
    if scan_first is not None:
        df = df.orderBy("doc_id").limit(scan_first).where(
            F.col("review_label").isNotNull() & (F.length("text") > min_length))
    return df.orderBy("doc_id").limit(n)


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, "labelled_posts")
    return df.groupBy("review_label").agg(F.count(F.lit(1)).alias("rows"))


def unexpected_labels(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, "labelled_posts")
    return df.where(F.col("review_label").isNotNull() & ~F.col("review_label").isin(L.VALID_CLASSES)).select(
        "review_label").distinct()


def label_space_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, "labelled_posts")
    counts = df.groupBy("source", "label", "review_label").agg(F.count(F.lit(1)).alias("rows"))
    # The window runs over the aggregated cells (a few per source), not over rows.
    per_source = Window.partitionBy("source")
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(per_source))


def source_label_agreement(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, "labelled_posts").where(F.col("review_label").isin(0, 2))
    agree = ((F.col("label") == 1) & (F.col("review_label") == 2)) | (
        (F.col("label") == 0) & (F.col("review_label") == 0))
    g = df.groupBy("source").agg(F.count(F.lit(1)).alias("rows"), F.count_if(agree).alias("agree"))
    return g.withColumn("percent", F.col("agree") / F.col("rows") * 100.0)


# --- The same results as DuckDB SQL, for tests ------------------------------

NONBLANK_SQL = "regexp_matches(coalesce({c}, ''), '" + T.NON_WS_PATTERN + "')"
VALID_CLASS_SQL = ("(TRY_CAST(CAST({c} AS VARCHAR) AS DOUBLE) IN (0, 1, 2))")

TRAINING_ROWS_SQL = (
    "SELECT doc_id, source, text, label, review_label FROM labelled_posts WHERE "
    + NONBLANK_SQL.replace("{c}", "text") + " AND " + VALID_CLASS_SQL.replace("{c}", "review_label")
)

PREPARE_TRAINING_ROWS_SQL = TRAINING_ROWS_SQL
DROP_MISSING_SQL = """SELECT * FROM labelled_posts WHERE doc_id IS NOT NULL AND source IS NOT NULL
    AND text IS NOT NULL AND label IS NOT NULL AND review_label IS NOT NULL"""
FILTER_VALID_LABELS_SQL = "SELECT * FROM labelled_posts WHERE " + VALID_CLASS_SQL.replace("{c}", "review_label")
FILTER_NONBLANK_SQL = "SELECT * FROM short_posts WHERE " + NONBLANK_SQL.replace("{c}", "text")
FILTER_MIN_LENGTH_SQL = "SELECT * FROM labelled_posts WHERE length(text) > 10"
ENCODE_LABELS_SQL = """SELECT doc_id, CAST(coalesce(
    CASE lower(trim(CAST(review_label AS VARCHAR))) WHEN 'negative' THEN 0 WHEN 'neutral' THEN 1 WHEN 'positive' THEN 2 END,
    CASE WHEN review_label IN (0, 1, 2) THEN review_label END, -1) AS INTEGER) AS class_id FROM labelled_posts"""
DECODE_LABELS_SQL = """SELECT doc_id,
    CASE review_label WHEN 0 THEN 'Negative' WHEN 1 THEN 'Neutral' WHEN 2 THEN 'Positive' END AS review_name,
    CASE label WHEN 0 THEN 'negative' WHEN 1 THEN 'positive' END AS label_name FROM labelled_posts"""
HEAD_ROWS_SQL = "SELECT * FROM labelled_posts ORDER BY doc_id LIMIT 5"
LABEL_DISTRIBUTION_SQL = "SELECT review_label, count(*) AS rows FROM labelled_posts GROUP BY review_label"
UNEXPECTED_LABELS_SQL = """SELECT DISTINCT review_label FROM labelled_posts
    WHERE review_label IS NOT NULL AND review_label NOT IN (0, 1, 2)"""
LABEL_SPACE_CROSSTAB_SQL = """SELECT source, label, review_label, count(*) AS rows,
    count(*) / sum(count(*)) OVER (PARTITION BY source) AS share FROM labelled_posts
    GROUP BY source, label, review_label"""
SOURCE_LABEL_AGREEMENT_SQL = """SELECT source, count(*) AS rows,
    count(*) FILTER (WHERE (label = 1 AND review_label = 2) OR (label = 0 AND review_label = 0)) AS agree,
    agree / rows * 100 AS percent FROM labelled_posts WHERE review_label IN (0, 2) GROUP BY source"""
