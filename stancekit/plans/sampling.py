"""Sampling, splitting and class-balance jobs over the training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancekit.operators import sampling as W
from stancekit.plans.corpus import POST_COLUMNS, TRAINING_ROWS_SQL, training_rows
from stancekit.session import read_table

LABEL = "review_label"


def sample_n(spark: SparkSession, folder: str, n: int = 100_000, seed=42) -> DataFrame:
    return W.sample_n(read_table(spark, folder, "labelled_posts"), n, seed)


def sample_fraction(spark: SparkSession, folder: str, frac: float = 0.1, seed=42) -> DataFrame:
    return W.sample_fraction(training_rows(spark, folder).select(*POST_COLUMNS), frac, seed)


def stratified_split(spark: SparkSession, folder: str, test_size: float = 0.2, seed=42) -> DataFrame:
    out = W.stratified_split(training_rows(spark, folder), LABEL, test_size, seed)
    return out.select("doc_id", LABEL, "split")


def stratified_subsample(spark: SparkSession, folder: str, frac: float = 0.02, seed=42) -> DataFrame:
    return W.stratified_subsample(training_rows(spark, folder).select(*POST_COLUMNS), LABEL, frac, seed)


def train_val_test_split(spark: SparkSession, folder: str, seed=42) -> DataFrame:
    out = W.train_val_test_split(training_rows(spark, folder), LABEL, seed=seed)
    return out.select("doc_id", LABEL, "split")


def class_quotas(spark: SparkSession, folder: str, cap: int = 75_000) -> DataFrame:
    counts = W.class_counts(training_rows(spark, folder), LABEL)
    return W.quota_table(spark, counts, W.class_quotas(counts, cap), LABEL)


def quota_sample(spark: SparkSession, folder: str, cap: int = 75_000, seed=42) -> DataFrame:
    return W.quota_sample(training_rows(spark, folder).select(*POST_COLUMNS), LABEL, cap, seed)


def stratified_folds(spark: SparkSession, folder: str, k: int = 3, seed=42) -> DataFrame:
    out = W.stratified_folds(training_rows(spark, folder), LABEL, k, seed)
    return out.select("doc_id", LABEL, "fold")


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    return W.class_weights(training_rows(spark, folder), LABEL)


# --- The same results as DuckDB SQL, for tests ------------------------------
# Hash order: md5(seed || ':' || doc_id), then doc_id. The quota arithmetic is
# integer largest remainder, as in the Spark jobs.

_HASH = "md5('42' || ':' || CAST(doc_id AS VARCHAR))"

SAMPLE_N_SQL = f"""SELECT * EXCLUDE (r) FROM (SELECT *, row_number() OVER (ORDER BY {_HASH}, doc_id) AS r
    FROM labelled_posts) WHERE r <= 100000"""

SAMPLE_FRACTION_SQL = f"""WITH t AS ({TRAINING_ROWS_SQL}),
r AS (SELECT *, row_number() OVER (ORDER BY {_HASH}, doc_id) AS r FROM t)
SELECT doc_id, source, text, label, review_label FROM r WHERE r <= (SELECT round_even(0.1 * count(*), 0) FROM t)"""

_RANKED = f"""WITH t AS ({TRAINING_ROWS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY review_label ORDER BY {_HASH}, doc_id) AS r FROM t),
counts AS (SELECT review_label, count(*) AS n FROM t GROUP BY review_label)"""

_REMAINDER = """,
tot AS (SELECT sum(n) AS total, CAST({total} AS BIGINT) AS k FROM counts),
shares AS (SELECT review_label, n, (k * n) // total AS base, (k * n) % total AS rem, k FROM counts, tot),
quota AS (SELECT review_label, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, review_label)
    <= k - sum(base) OVER () THEN 1 ELSE 0 END AS quota FROM shares)"""

STRATIFIED_SPLIT_SQL = _RANKED + _REMAINDER.replace("{total}", "ceil(0.2 * sum(n))") + """
SELECT r.doc_id, r.review_label, CASE WHEN r.r <= q.quota THEN 'test' ELSE 'train' END AS split
FROM r JOIN quota q USING (review_label)"""

STRATIFIED_SUBSAMPLE_SQL = _RANKED + _REMAINDER.replace("{total}", "floor(0.02 * sum(n))") + """
SELECT r.doc_id, r.source, r.text, r.label, r.review_label FROM r JOIN quota q USING (review_label) WHERE r.r <= q.quota"""

TRAIN_VAL_TEST_SPLIT_SQL = _RANKED + """,
q AS (SELECT review_label, round_even(0.2 * n, 0) AS te, n FROM counts),
q2 AS (SELECT review_label, te, round_even(0.125 * (n - te), 0) AS va FROM q)
SELECT r.doc_id, r.review_label, CASE WHEN r.r <= te THEN 'test' WHEN r.r <= te + va THEN 'validation'
    ELSE 'train' END AS split FROM r JOIN q2 USING (review_label)"""

STRATIFIED_FOLDS_SQL = _RANKED + """
SELECT doc_id, review_label, CAST((r - 1) % 3 AS INTEGER) AS fold FROM r"""

CLASS_WEIGHTS_SQL = f"""WITH t AS ({TRAINING_ROWS_SQL}), c AS (SELECT review_label, count(*) AS rows FROM t GROUP BY 1)
SELECT review_label, rows, sum(rows) OVER () / (count(*) OVER () * rows) AS weight FROM c"""

CLASS_QUOTAS_SQL = f"""WITH t AS ({TRAINING_ROWS_SQL}), c AS (SELECT review_label, count(*) AS rows FROM t GROUP BY 1),
q AS (SELECT review_label, rows, greatest(1, floor(rows / sum(rows) OVER () * 75000)) AS quota FROM c),
top AS (SELECT review_label FROM q ORDER BY quota DESC, review_label LIMIT 1)
SELECT review_label, rows, CAST(quota + CASE WHEN review_label = (SELECT review_label FROM top)
    THEN 75000 - sum(quota) OVER () ELSE 0 END AS BIGINT) AS quota FROM q"""

QUOTA_SAMPLE_SQL = f"""WITH t AS ({TRAINING_ROWS_SQL}), c AS (SELECT review_label, count(*) AS rows FROM t GROUP BY 1),
q AS (SELECT review_label, rows, greatest(1, floor(rows / sum(rows) OVER () * 75000)) AS quota FROM c),
top AS (SELECT review_label FROM q ORDER BY quota DESC, review_label LIMIT 1),
fq AS (SELECT review_label, quota + CASE WHEN review_label = (SELECT review_label FROM top)
    THEN 75000 - sum(quota) OVER () ELSE 0 END AS quota FROM q),
r AS (SELECT *, row_number() OVER (PARTITION BY review_label ORDER BY {_HASH}, doc_id) AS r FROM t)
SELECT r.doc_id, r.source, r.text, r.label, r.review_label FROM r JOIN fq USING (review_label)
WHERE (SELECT count(*) FROM t) <= 75000 OR r.r <= fq.quota"""
