"""Evaluation and comparison jobs over stored model scores.

Scores come from ``model_logits`` (one logits triple per document and model);
truth is the teacher class in ``labelled_posts``. The ``*_SQL`` constants state
each result in DuckDB SQL for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stancekit.operators import evaluation as E
from stancekit.session import read_table


def predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded scores of documents that exist in the labelled corpus."""
    posts = read_table(spark, folder, "labelled_posts").select("doc_id")
    return E.decode_scores(read_table(spark, folder, "model_logits")).join(posts, "doc_id", "left_semi")


def scored(spark: SparkSession, folder: str) -> DataFrame:
    truth = E.truth_table(read_table(spark, folder, "labelled_posts"))
    return E.scored_rows(E.decode_scores(read_table(spark, folder, "model_logits")), truth)


def source_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and macro F1 of each model on each source corpus.

    Shows which corpus a model fails on: the sources differ in length and
    style, and an overall score can hide a weak one.
    """
    posts = read_table(spark, folder, "labelled_posts")
    truth = E.truth_table(posts).join(posts.select("doc_id", "source"), "doc_id")
    rows = E.scored_rows(E.decode_scores(read_table(spark, folder, "model_logits")), truth)
    by = ("model", "source")
    overall = E.overall_metrics(E.per_class_metrics(E.cell_counts(rows, by=by), by=by), by=by)
    return overall.select("model", "source", "rows", "accuracy", "f1_macro")


def calibration_table(spark: SparkSession, folder: str) -> DataFrame:
    """Confidence in tenths against observed accuracy, per model."""
    return E.calibration_table(scored(spark, folder))


def decode_scores(spark: SparkSession, folder: str) -> DataFrame:
    return E.decode_scores(read_table(spark, folder, "model_logits"))


def soft_targets(spark: SparkSession, folder: str, temperature: float = 2.0) -> DataFrame:
    return E.soft_targets(read_table(spark, folder, "model_logits"), temperature=temperature)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return E.confusion_matrix(E.cell_counts(scored(spark, folder)))


def per_class_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return E.per_class_metrics(E.cell_counts(scored(spark, folder))).select(
        "model", "class_id", "precision", "recall", "f1", "support")


def overall_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return E.overall_metrics(E.per_class_metrics(E.cell_counts(scored(spark, folder))))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    return E.classification_report(E.per_class_metrics(E.cell_counts(scored(spark, folder))))


def confidence_summary(spark: SparkSession, folder: str) -> DataFrame:
    return E.confidence_summary(scored(spark, folder))


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return E.model_leaderboard(overall_metrics(spark, folder))


def prediction_table(spark: SparkSession, folder: str) -> DataFrame:
    return E.prediction_table(scored(spark, folder))


def compare_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return E.compare_predictions(predictions(spark, folder))


def confidence_pairs(spark: SparkSession, folder: str, model_a: str = "tfidf_logreg",
                     model_b: str = "encoder_head") -> DataFrame:
    return E.confidence_pairs(predictions(spark, folder), model_a, model_b)


def model_consensus(spark: SparkSession, folder: str) -> DataFrame:
    return E.model_consensus(predictions(spark, folder))


def most_confident_model(spark: SparkSession, folder: str) -> DataFrame:
    return E.most_confident_model(predictions(spark, folder))


def prediction_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return E.prediction_distribution(predictions(spark, folder))


def pairwise_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return E.pairwise_agreement(predictions(spark, folder))


def mean_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return E.mean_agreement(pairwise_agreement(spark, folder))


def cross_entropy(spark: SparkSession, folder: str) -> DataFrame:
    truth = E.truth_table(read_table(spark, folder, "labelled_posts"))
    return E.cross_entropy(read_table(spark, folder, "model_logits"), truth)


def distillation_loss(spark: SparkSession, folder: str) -> DataFrame:
    truth = E.truth_table(read_table(spark, folder, "labelled_posts"))
    return E.distillation_loss(read_table(spark, folder, "model_logits"), truth)


# --- The same results as DuckDB SQL, for tests ------------------------------

DECODED_CTE_SQL = """
WITH d0 AS (SELECT doc_id, model, logits, list_max(logits) AS m FROM model_logits WHERE logits IS NOT NULL),
d1 AS (SELECT *, list_transform(logits, lambda x: exp(x - m)) AS e FROM d0),
decoded AS (SELECT doc_id, model, CAST(list_position(logits, m) - 1 AS INTEGER) AS predicted_label,
    e[list_position(logits, m)] / list_sum(e) AS confidence,
    list_transform(e, lambda x: x / list_sum(e)) AS probabilities FROM d1),
preds AS (SELECT * FROM decoded WHERE doc_id IN (SELECT doc_id FROM labelled_posts)
    AND model IN ('tfidf_logreg', 'embedding_mlp', 'encoder_head', 'teacher')),
truth AS (SELECT doc_id, CAST(review_label AS INTEGER) AS true_label FROM labelled_posts WHERE review_label IN (0, 1, 2)),
scored AS (SELECT d.*, t.true_label FROM decoded d JOIN truth t USING (doc_id)),
cls(class_id) AS (VALUES (0), (1), (2)),
pc0 AS (SELECT s.model, c.class_id,
    count(*) FILTER (WHERE s.true_label = c.class_id AND s.predicted_label = c.class_id) AS tp,
    count(*) FILTER (WHERE s.predicted_label = c.class_id) AS predicted,
    count(*) FILTER (WHERE s.true_label = c.class_id) AS support
    FROM scored s, cls c GROUP BY s.model, c.class_id),
pc AS (SELECT model, class_id, tp, predicted, support,
    CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted::DOUBLE END AS precision,
    CASE WHEN support = 0 THEN 0.0 ELSE tp / support::DOUBLE END AS recall FROM pc0),
pcf AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM pc),
overall AS (SELECT model, sum(tp) / sum(support)::DOUBLE AS accuracy, sum(tp) / sum(support)::DOUBLE AS f1_micro,
    avg(f1) FILTER (WHERE support > 0 OR predicted > 0) AS f1_macro,
    sum(f1 * support) / sum(support) AS f1_weighted,
    avg(precision) FILTER (WHERE support > 0 OR predicted > 0) AS precision_macro,
    avg(recall) FILTER (WHERE support > 0 OR predicted > 0) AS recall_macro,
    CAST(sum(support) AS BIGINT) AS rows FROM pcf GROUP BY model)
"""

CLASS_NAME_SQL = "CASE {c} WHEN 0 THEN 'Negative' WHEN 1 THEN 'Neutral' WHEN 2 THEN 'Positive' END"

DECODE_SCORES_SQL = DECODED_CTE_SQL + "SELECT * FROM decoded"

SOFT_TARGETS_SQL = """
WITH t AS (SELECT doc_id, list_transform(logits, lambda x: x / 2.0) AS z FROM model_logits
    WHERE model = 'teacher' AND logits IS NOT NULL),
e AS (SELECT doc_id, list_transform(z, lambda x: exp(x - list_max(z))) AS e FROM t)
SELECT doc_id, list_transform(e, lambda x: x / list_sum(e)) AS soft FROM e"""

CONFUSION_MATRIX_SQL = DECODED_CTE_SQL + """
SELECT s.model, t.class_id AS true_label, p.class_id AS predicted_label,
    CAST(count(*) FILTER (WHERE s.true_label = t.class_id AND s.predicted_label = p.class_id) AS BIGINT) AS rows
FROM scored s, cls t, cls p GROUP BY s.model, t.class_id, p.class_id"""

PER_CLASS_METRICS_SQL = DECODED_CTE_SQL + """
SELECT model, class_id, precision, recall, f1, CAST(support AS BIGINT) AS support FROM pcf"""

OVERALL_METRICS_SQL = DECODED_CTE_SQL + "SELECT * FROM overall"

CLASSIFICATION_REPORT_SQL = DECODED_CTE_SQL + """
SELECT model, """ + CLASS_NAME_SQL.replace("{c}", "class_id") + """ AS row_name, precision, recall, f1,
    CAST(support AS BIGINT) AS support FROM pcf
UNION ALL SELECT model, 'accuracy', NULL, NULL, accuracy, rows FROM overall
UNION ALL SELECT model, 'macro avg', precision_macro, recall_macro, f1_macro, rows FROM overall
UNION ALL SELECT model, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
    sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM pcf GROUP BY model"""

CONFIDENCE_SUMMARY_SQL = DECODED_CTE_SQL + """
SELECT model, avg(confidence) AS mean_confidence, min(confidence) AS min_confidence,
    max(confidence) AS max_confidence FROM scored GROUP BY model"""

MODEL_LEADERBOARD_SQL = DECODED_CTE_SQL + """
SELECT CAST(row_number() OVER (ORDER BY f1_macro DESC, model) AS INTEGER) AS rank, model, accuracy,
    precision_macro, recall_macro, f1_macro, rows FROM overall"""

PREDICTION_TABLE_SQL = DECODED_CTE_SQL + """
SELECT doc_id, model, true_label, predicted_label, confidence,
    """ + CLASS_NAME_SQL.replace("{c}", "true_label") + """ AS true_sentiment,
    """ + CLASS_NAME_SQL.replace("{c}", "predicted_label") + """ AS predicted_sentiment FROM scored"""

COMPARE_PREDICTIONS_SQL = DECODED_CTE_SQL + "SELECT doc_id" + "".join(
    f", max({CLASS_NAME_SQL.replace('{c}', 'predicted_label')}) FILTER (WHERE model = '{m}') AS {m}_sentiment"
    f", max(confidence) FILTER (WHERE model = '{m}') AS {m}_confidence"
    for m in E.MODEL_ORDER
) + " FROM preds GROUP BY doc_id"

CONFIDENCE_PAIRS_SQL = DECODED_CTE_SQL + """
SELECT a.doc_id, a.confidence AS confidence_a, b.confidence AS confidence_b
FROM preds a JOIN preds b ON a.doc_id = b.doc_id AND a.model = 'tfidf_logreg' AND b.model = 'encoder_head'"""

MODEL_CONSENSUS_SQL = DECODED_CTE_SQL + """
SELECT doc_id, CAST(count(*) AS INTEGER) AS models, min(predicted_label) = max(predicted_label) AS agree,
    CASE WHEN min(predicted_label) = max(predicted_label) THEN min(predicted_label) END AS agreed_label
FROM preds GROUP BY doc_id HAVING count(*) >= 2"""

MOST_CONFIDENT_MODEL_SQL = DECODED_CTE_SQL + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY confidence DESC,
    list_position(['tfidf_logreg', 'embedding_mlp', 'encoder_head', 'teacher'], model)) AS r FROM preds)
SELECT doc_id, model, predicted_label, confidence FROM ranked WHERE r = 1"""

PREDICTION_DISTRIBUTION_SQL = DECODED_CTE_SQL + """,
m AS (SELECT DISTINCT model FROM preds), c AS (SELECT DISTINCT predicted_label FROM preds)
SELECT m.model, c.predicted_label, CAST(count(p.doc_id) AS BIGINT) AS rows
FROM m CROSS JOIN c LEFT JOIN preds p ON p.model = m.model AND p.predicted_label = c.predicted_label
GROUP BY m.model, c.predicted_label"""

PAIRWISE_AGREEMENT_SQL = DECODED_CTE_SQL + """,
models(pos, model) AS (VALUES (1, 'tfidf_logreg'), (2, 'embedding_mlp'), (3, 'encoder_head'), (4, 'teacher')),
texts AS (SELECT DISTINCT doc_id FROM preds),
pairs AS (SELECT a.model AS model_a, b.model AS model_b FROM models a JOIN models b ON a.pos < b.pos),
cmp AS (SELECT pr.model_a, pr.model_b, t.doc_id, pa.predicted_label AS la, pb.predicted_label AS lb
    FROM pairs pr CROSS JOIN texts t
    LEFT JOIN preds pa ON pa.doc_id = t.doc_id AND pa.model = pr.model_a
    LEFT JOIN preds pb ON pb.doc_id = t.doc_id AND pb.model = pr.model_b),
agg AS (SELECT model_a, model_b, CAST(count(*) FILTER (WHERE la = lb) AS BIGINT) AS matches,
    CAST(count(*) AS BIGINT) AS total FROM cmp GROUP BY model_a, model_b)
SELECT model_a, model_b, matches, total, matches / total::DOUBLE * 100 AS percent FROM agg"""

MEAN_AGREEMENT_SQL = PAIRWISE_AGREEMENT_SQL.replace(
    "SELECT model_a, model_b, matches, total, matches / total::DOUBLE * 100 AS percent FROM agg",
    "SELECT CAST(count(*) AS BIGINT) AS pairs, avg(matches / total::DOUBLE * 100) AS mean_percent FROM agg")

CROSS_ENTROPY_SQL = """
WITH truth AS (SELECT doc_id, CAST(review_label AS INTEGER) AS y FROM labelled_posts WHERE review_label IN (0, 1, 2)),
r AS (SELECT l.model, t.y, list_max(l.logits) AS m, l.logits FROM model_logits l JOIN truth t USING (doc_id)
    WHERE l.logits IS NOT NULL),
loss AS (SELECT model, y, m + ln(list_sum(list_transform(logits, lambda x: exp(x - m)))) - logits[y + 1] AS loss FROM r),
pcl AS (SELECT model, y, count(*) AS n, sum(loss) AS s FROM loss GROUP BY model, y)
SELECT model, CAST(sum(n) AS BIGINT) AS rows, sum(s) / sum(n) AS loss, avg(s / n) AS weighted_loss FROM pcl GROUP BY model"""

DISTILLATION_LOSS_SQL = """
WITH truth AS (SELECT doc_id, CAST(review_label AS INTEGER) AS y FROM labelled_posts WHERE review_label IN (0, 1, 2)),
t AS (SELECT doc_id, logits AS t FROM model_logits WHERE model = 'teacher' AND logits IS NOT NULL),
s AS (SELECT doc_id, model, logits AS s FROM model_logits WHERE model <> 'teacher' AND logits IS NOT NULL),
r AS (SELECT s.model, s.s, t.t, truth.y FROM s JOIN t USING (doc_id) JOIN truth USING (doc_id)),
z AS (SELECT model, y, s, list_transform(t, lambda x: x / 2.0) AS tz, list_transform(s, lambda x: x / 2.0) AS sz FROM r),
p AS (SELECT model, y, s,
    list_transform(tz, lambda x: exp(x - list_max(tz))) AS te, list_transform(sz, lambda x: exp(x - list_max(sz))) AS se FROM z),
q AS (SELECT model, y, s, list_transform(te, lambda x: x / list_sum(te)) AS pt,
    list_transform(se, lambda x: x / list_sum(se)) AS ps FROM p),
l AS (SELECT model,
    0.7 * (list_max(s) + ln(list_sum(list_transform(s, lambda x: exp(x - list_max(s))))) - s[y + 1])
    + 0.3 * list_sum(list_transform(list_zip(pt, ps), lambda k: CASE WHEN k[1] > 0 THEN k[1] * (ln(k[1]) - ln(k[2])) ELSE 0 END))
    AS loss FROM q)
SELECT model, CAST(count(*) AS BIGINT) AS rows, avg(loss) AS loss FROM l GROUP BY model"""

SOURCE_METRICS_SQL = """
WITH d0 AS (SELECT doc_id, model, logits, list_max(logits) AS m FROM model_logits WHERE logits IS NOT NULL),
decoded AS (SELECT doc_id, model, CAST(list_position(logits, m) - 1 AS INTEGER) AS predicted_label FROM d0),
truth AS (SELECT doc_id, source, CAST(review_label AS INTEGER) AS true_label FROM labelled_posts
    WHERE review_label IN (0, 1, 2)),
scored AS (SELECT d.model, t.source, t.true_label, d.predicted_label FROM decoded d JOIN truth t USING (doc_id)),
cls(class_id) AS (VALUES (0), (1), (2)),
pc0 AS (SELECT s.model, s.source, c.class_id,
    count(*) FILTER (WHERE s.true_label = c.class_id AND s.predicted_label = c.class_id) AS tp,
    count(*) FILTER (WHERE s.predicted_label = c.class_id) AS predicted,
    count(*) FILTER (WHERE s.true_label = c.class_id) AS support
    FROM scored s, cls c GROUP BY s.model, s.source, c.class_id),
pc AS (SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted::DOUBLE END AS precision,
    CASE WHEN support = 0 THEN 0.0 ELSE tp / support::DOUBLE END AS recall FROM pc0),
pcf AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
    FROM pc)
SELECT model, source, CAST(sum(support) AS BIGINT) AS rows, sum(tp) / sum(support)::DOUBLE AS accuracy,
    avg(f1) FILTER (WHERE support > 0 OR predicted > 0) AS f1_macro
FROM pcf GROUP BY model, source"""

CALIBRATION_TABLE_SQL = DECODED_CTE_SQL + """
SELECT model, CAST(least(floor(confidence * 10), 9) AS INTEGER) AS bucket, count(*) AS rows,
    avg(confidence) AS mean_confidence, avg(CASE WHEN predicted_label = true_label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM scored GROUP BY model, bucket"""
