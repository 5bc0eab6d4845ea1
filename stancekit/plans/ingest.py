"""Ingest-side jobs over tables: per-source counts, CSV round trip, metrics reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancekit.operators import evaluation as E
from stancekit.plans.evaluation import scored
from stancekit.session import read_table, scratch_path
from stancekit.sources import corpora as S
from stancekit.sources import sinks as K

# Reports carry this time unless a caller passes the time of its own run, so
# that reruns over the same tables give identical files.
DEFAULT_REPORT_TIME = "2027-01-01T00:00:00+00:00"


def loaded_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four corpora recoded exactly as their file loaders recode them."""
    posts = read_table(spark, folder, "short_posts").select(*S.POSTS_FIELDS)
    return {
        "polarity": S.recode_polarity(read_table(spark, folder, "polarity_reviews")),
        "star": S.recode_stars(read_table(spark, folder, "star_reviews")),
        "posts": S.recode_positional(posts),
        "forum": S.recode_category(read_table(spark, folder, "forum_comments")),
    }


def combine_corpora(spark: SparkSession, folder: str) -> DataFrame:
    """The four recoded corpora in one table, rows with a null dropped, repeats kept."""
    loaded = loaded_tables(spark, folder)
    union = None
    for kind, df in loaded.items():
        part = df.select(F.lit(kind).alias("source"), "text", "label")
        union = part if union is None else union.unionByName(part)
    return S.combine_corpora(union)


def corpus_counts(spark: SparkSession, folder: str) -> DataFrame:
    return S.corpus_counts(loaded_tables(spark, folder))


def write_csv(spark: SparkSession, folder: str, path: str | None = None, mode: str = "overwrite") -> DataFrame:
    """Write polarity_reviews as headed CSV and read it back with the same schema."""
    path = path or scratch_path(spark, "polarity_csv")
    df = read_table(spark, folder, "polarity_reviews")
    K.write_csv(df, path, mode)
    return K.read_csv(spark, path, S.POLARITY_SCHEMA)


def write_metrics_report(spark: SparkSession, folder: str, path: str | None = None,
                         timestamp: str = DEFAULT_REPORT_TIME) -> DataFrame:
    """Write one nested JSON metrics report per model and read the files back."""
    rows = scored(spark, folder)
    cells = E.cell_counts(rows)
    per_class = E.per_class_metrics(cells)
    reports = K.metrics_reports(E.overall_metrics(per_class), per_class, cells,
                                E.confidence_summary(rows), timestamp)
    return K.write_metrics_reports(reports, path or scratch_path(spark, "metrics_reports"))


# --- The same results as DuckDB SQL, for tests ------------------------------

CORPUS_COUNTS_SQL = """
SELECT 'polarity' AS source, count(*) AS loaded,
    count(*) FILTER (WHERE review IS NOT NULL AND sentiment IS NOT NULL) AS kept FROM polarity_reviews
UNION ALL SELECT 'star', count(*), count(*) FROM star_reviews WHERE stars IS NULL OR stars >= 4 OR stars <= 2
UNION ALL SELECT 'posts', count(*), count(*) FILTER (WHERE text IS NOT NULL) FROM short_posts
    WHERE target IS NOT NULL AND target <> 2
UNION ALL SELECT 'forum', count(*), count(*) FILTER (WHERE clean_comment IS NOT NULL) FROM forum_comments
    WHERE category IS NOT NULL AND category <> 0"""

WRITE_CSV_SQL = "SELECT review, sentiment FROM polarity_reviews"
