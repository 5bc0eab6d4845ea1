"""Score decoding, metrics and model comparison on hand-written predictions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from stancekit.functions import scores as S
from stancekit.operators import evaluation as E

TRUTH = [0, 0, 0, 1, 2, 2, 2, 2]
PRED = [0, 0, 1, 1, 0, 2, 2, 2]


@pytest.fixture
def scored(spark):
    rows = [(i, "m", t, p, 0.5 + 0.05 * i) for i, (t, p) in enumerate(zip(TRUTH, PRED))]
    return spark.createDataFrame(rows, "doc_id long, model string, true_label int, predicted_label int, confidence double")


def test_decode_and_soft_targets(spark):
    df = spark.createDataFrame([([0.0, 0.0, 0.0],), ([1.0, 3.0, 3.0],)], "l array<double>")
    pred, conf, probs = S.decode(F.col("l"))
    rows = df.select(pred.alias("p"), conf.alias("c"), probs.alias("q")).collect()
    assert rows[0]["p"] == 0 and round(rows[0]["c"], 6) == 0.333333
    assert rows[1]["p"] == 1 and math.isclose(sum(rows[1]["q"]), 1.0)
    soft = df.limit(1).select(S.softmax(F.array(F.lit(2.0), F.lit(0.0), F.lit(-2.0)), 2.0).alias("s")).first()["s"]
    assert [round(x, 6) for x in soft] == [0.665241, 0.244728, 0.090031]


def test_confusion_and_overall(spark, scored):
    cells = E.cell_counts(scored)
    cm = {(r["true_label"], r["predicted_label"]): r["rows"] for r in E.confusion_matrix(cells).collect()}
    assert [[cm[(t, p)] for p in range(3)] for t in range(3)] == [[2, 1, 0], [0, 1, 0], [1, 0, 3]]
    o = E.overall_metrics(E.per_class_metrics(cells)).first()
    assert o["accuracy"] == 0.75 and o["f1_micro"] == 0.75 and o["rows"] == 8
    assert [round(o[k], 6) for k in ("f1_macro", "f1_weighted", "precision_macro", "recall_macro")] == [
        0.730159, 0.761905, 0.722222, 0.805556]


def test_report_and_leaderboard(spark, scored):
    per_class = E.per_class_metrics(E.cell_counts(scored))
    report = {r["row_name"]: r for r in E.classification_report(per_class).collect()}
    assert set(report) == {"Negative", "Neutral", "Positive", "accuracy", "macro avg", "weighted avg"}
    assert report["accuracy"]["f1"] == 0.75 and report["accuracy"]["precision"] is None
    assert report["Neutral"]["support"] == 1
    board = E.model_leaderboard(E.overall_metrics(per_class)).first()
    assert board["rank"] == 1 and board["model"] == "m"


def test_comparison_tables(spark):
    # A 0 1 2 2, B 0 1 2 0, C 0 2 - 0 over four texts
    rows = [(d, m, p, c) for m, preds, c in (("A", [0, 1, 2, 2], 0.9), ("B", [0, 1, 2, 0], 0.8), ("C", [0, 2, None, 0], 0.9))
            for d, p in enumerate(preds) if p is not None]
    preds = spark.createDataFrame(rows, "doc_id long, model string, predicted_label int, confidence double")
    models = ["A", "B", "C"]
    pair = {(r["model_a"], r["model_b"]): r["percent"] for r in E.pairwise_agreement(preds, models).collect()}
    assert pair == {("A", "B"): 75.0, ("A", "C"): 25.0, ("B", "C"): 50.0}
    assert E.mean_agreement(E.pairwise_agreement(preds, models)).first()["mean_percent"] == 50.0
    # Models that predicted nothing form no pairs.
    assert E.mean_agreement(E.pairwise_agreement(preds)).first() == (3, 50.0)
    assert E.pairwise_agreement(preds.limit(0)).count() == 0
    top = {r["doc_id"]: r["model"] for r in E.most_confident_model(preds, models).collect()}
    assert top[0] == "A" and top[2] == "A"
    cons = {r["doc_id"]: (r["models"], r["agree"], r["agreed_label"]) for r in E.model_consensus(preds, models).collect()}
    assert cons[0] == (3, True, 0) and cons[2] == (2, True, 2) and cons[3] == (3, False, None)
    side = E.compare_predictions(preds, models)
    assert side.columns == ["doc_id", "A_sentiment", "A_confidence", "B_sentiment", "B_confidence",
                            "C_sentiment", "C_confidence"]
    assert side.where("doc_id = 2").first()["C_sentiment"] is None
    dist = {(r["model"], r["predicted_label"]): r["rows"] for r in E.prediction_distribution(preds, models).collect()}
    assert len(dist) == 9 and dist[("B", 2)] == 1 and dist[("C", 1)] == 0


def test_losses(spark):
    logits = spark.createDataFrame([(1, "teacher", [2.0, 0.0, -2.0]), (1, "student", [0.0, 0.0, 0.0])],
                                   "doc_id long, model string, logits array<double>")
    truth = spark.createDataFrame([(1, 0)], "doc_id long, true_label int")
    d = E.distillation_loss(logits, truth).first()
    assert d["model"] == "student" and round(d["loss"], 6) == 0.848894
    ce = {r["model"]: r["loss"] for r in E.cross_entropy(logits, truth).collect()}
    assert math.isclose(ce["student"], math.log(3))


def test_metrics_by_model_and_source(spark):
    rows = [(1, "m", "a", 0, 0, 0.9), (2, "m", "a", 1, 1, 0.8), (3, "m", "b", 2, 0, 0.6), (4, "m", "b", 2, 2, 0.7)]
    scored = spark.createDataFrame(
        rows, "doc_id long, model string, source string, true_label int, predicted_label int, confidence double")
    by = ("model", "source")
    out = {r["source"]: r for r in E.overall_metrics(E.per_class_metrics(E.cell_counts(scored, by=by), by=by),
                                                      by=by).collect()}
    assert out["a"]["accuracy"] == 1.0 and out["a"]["rows"] == 2
    assert out["b"]["accuracy"] == 0.5 and round(out["b"]["f1_macro"], 6) == round((0 + 2 / 3) / 2, 6)


def test_calibration_buckets(spark):
    rows = [(1, "m", 0, 0, 0.95), (2, "m", 0, 1, 0.91), (3, "m", 1, 1, 1.0), (4, "m", 2, 2, 0.35)]
    scored = spark.createDataFrame(rows, "doc_id long, model string, true_label int, predicted_label int, confidence double")
    got = {r["bucket"]: (r["rows"], round(r["accuracy"], 6)) for r in E.calibration_table(scored).collect()}
    assert got == {9: (3, 0.666667), 3: (1, 1.0)}
