"""Whole jobs: model comparison, validation on held-out rows, and labelling raw corpora.

The evaluation jobs persist the decoded prediction table once and derive every
report from it, writing each table under one output folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancekit.operators import cleaning as C
from stancekit.operators import evaluation as E
from stancekit.operators import sampling as W
from stancekit.operators import scoring as P
from stancekit.plans.cleaning import lexicon
from stancekit.plans.corpus import training_rows
from stancekit.plans.ingest import DEFAULT_REPORT_TIME, combine_corpora
from stancekit.session import materialize, read_table, scratch_path
from stancekit.sources import sinks as K
from stancekit.sources.corpora import with_row_keys
from stancekit.stages import StagedJob


def _write_all(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    rows = []
    for name, df in tables.items():
        path = os.path.join(out_dir, name)
        df.write.mode("overwrite").parquet(path)
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "artifact string, path string, rows bigint")


def compare_models_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Side-by-side predictions, consensus, distributions and agreement of every model."""
    out_dir = out_dir or scratch_path(spark, "compare_models")
    posts = read_table(spark, folder, "labelled_posts").select("doc_id")
    preds = materialize(
        E.decode_scores(read_table(spark, folder, "model_logits")).join(posts, "doc_id", "left_semi"),
        spark, "compare_predictions")
    pairwise = E.pairwise_agreement(preds)
    tables = {
        "side_by_side": E.compare_predictions(preds),
        "consensus": E.model_consensus(preds),
        "most_confident": E.most_confident_model(preds),
        "distribution": E.prediction_distribution(preds),
        "pairwise_agreement": pairwise,
        "mean_agreement": E.mean_agreement(pairwise),
        "confidence_pairs": E.confidence_pairs(preds, "tfidf_logreg", "encoder_head"),
    }
    return _write_all(spark, tables, out_dir)


def validate_models_job(spark: SparkSession, folder: str, cap: int = 75_000, seed: int = 42,
                        out_dir: str | None = None, timestamp: str = DEFAULT_REPORT_TIME) -> DataFrame:
    """Cap-sample the held-out rows by class, score every model, write reports; return the leaderboard."""
    out_dir = out_dir or scratch_path(spark, "validate_models")
    rows = training_rows(spark, folder)
    held_out = W.stratified_split(rows, "review_label", 0.2, seed).where(F.col("split") == "test").drop("split")
    sample = W.quota_sample(held_out, "review_label", cap, seed)
    truth = E.truth_table(sample)
    scored = materialize(E.scored_rows(E.decode_scores(read_table(spark, folder, "model_logits")), truth),
                         spark, "validation_scored")
    cells = E.cell_counts(scored)
    per_class = E.per_class_metrics(cells)
    overall = E.overall_metrics(per_class)
    E.prediction_table(scored).write.mode("overwrite").parquet(os.path.join(out_dir, "predictions"))
    K.write_metrics_reports(K.metrics_reports(overall, per_class, cells, E.confidence_summary(scored), timestamp),
                            os.path.join(out_dir, "reports"))
    board = E.model_leaderboard(overall)
    board.write.mode("overwrite").parquet(os.path.join(out_dir, "leaderboard"))
    return spark.read.parquet(os.path.join(out_dir, "leaderboard"))


def label_raw_corpora(spark: SparkSession, folder: str, scorer, job_dir: str | None = None,
                      batch_size: int = 64) -> DataFrame:
    """From the four raw corpora to training data: combine, give keys, clean, label with the teacher.

    The stages are stored under ``job_dir`` and a job that was stopped goes on
    after the last whole one. The result lies there as ``labelled_posts``, so
    training jobs take ``job_dir`` for their folder. The teacher sees cleaned
    text; where that is empty the class is null.
    """
    job = StagedJob(spark, job_dir or scratch_path(spark, "label_raw_corpora"))
    combined = job.stage("combined", lambda: with_row_keys(combine_corpora(spark, folder)))
    nouns, exceptions, stops = lexicon(spark, folder)
    cleaned = job.stage("cleaned", lambda: C.clean_corpus(combined, "text", "doc_id", nouns, exceptions, stops))

    def labelled() -> DataFrame:
        out = P.pseudo_label(cleaned, scorer, "preprocessed_text", "review_label", batch_size)
        return out.select("doc_id", "source", "text", "label", "preprocessed_text", F.col("review_label").cast("long"))

    return job.stage("labelled_posts", labelled)
