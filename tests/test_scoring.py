"""Batched inference with a supplied scorer, pseudo-labels and incremental scoring."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stancekit.operators import scoring as P
from stancekit.streaming import scoring as ST

CUES = [["bad", "awful"], ["okay"], ["good", "great"]]
# Made-up short posts.
POSTS = [(1, "good good bad"), (2, "Awful"), (3, "   "), (4, None), (5, "okay great"), (6, "nothing here")]


@pytest.fixture
def posts(spark):
    return spark.createDataFrame(POSTS, "doc_id long, text string")


def brute_force(text):
    words = text.lower().split()
    logits = [sum(w in c for w in words) for c in CUES]
    return logits.index(max(logits))


def test_predict_batches_matches_brute_force_for_any_batch_size(spark, posts):
    scorer = P.LexiconScorer(CUES)
    want = {i: brute_force(t) for i, t in POSTS if t and t.strip()}
    for size in (1, 2, 16):
        got = {r["doc_id"]: r["predicted_label"] for r in P.predict_batches(posts, scorer, batch_size=size).collect()}
        assert got == want
    row = P.predict_batches(posts, scorer).where("doc_id = 1").first()
    assert abs(sum(row["probabilities"]) - 1.0) < 1e-12 and row["failed"] is False


def test_failed_batch_fails_or_falls_back(spark, posts):
    # Defined here so that it is pickled by value for the Python workers.
    class Broken:
        def __call__(self, texts):
            raise RuntimeError("scorer down")

    with pytest.raises(Exception):
        P.predict_batches(posts, Broken()).collect()
    rows = P.predict_batches(posts, Broken(), fallback=True).collect()
    assert all(r["failed"] and r["predicted_label"] == 1 and r["probabilities"] == [0.33, 0.34, 0.33] for r in rows)


def test_pseudo_label_blank_gets_null(spark, posts):
    out = {r["doc_id"]: r["teacher_label"] for r in P.pseudo_label(posts, P.LexiconScorer(CUES)).collect()}
    assert out[3] is None and out[4] is None and out[1] == 2 and len(out) == 6


def test_label_corpus_restarts_without_loss_or_duplicates(spark, tmp_path):
    rows = [(i, f"text {'good' if i % 3 else 'bad'} {i}") for i in range(50)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    out = str(tmp_path / "labelled")
    scorer = P.LexiconScorer(CUES)
    partial = ST.label_corpus(spark, df, out, scorer, chunk_size=8, max_chunks=2)
    assert partial.count() == 16
    full = ST.label_corpus(spark, df, out, scorer, chunk_size=8)
    again = ST.label_corpus(spark, df, out, scorer, chunk_size=8)
    ids = [r["doc_id"] for r in again.collect()]
    assert sorted(ids) == list(range(50)) and full.count() == 50
    want = {r["doc_id"]: r["teacher_label"] for r in P.pseudo_label(df, scorer).collect()}
    assert {r["doc_id"]: r["teacher_label"] for r in again.collect()} == want


def test_stream_equals_batch_across_restart(spark, tmp_path):
    schema = "id long, text string"
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = [(1, "good"), (2, "bad bad"), (3, "  ")]
    second = [(4, "okay"), (2, "bad bad")]
    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(src)
    scorer = P.LexiconScorer(CUES)
    assert ST.score_stream(spark, src, out, ckpt, scorer, schema).count() == 2
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(src)
    result = ST.score_stream(spark, src, out, ckpt, scorer, schema)
    got = sorted((r["id"], r["predicted_label"]) for r in result.collect())
    assert got == [(1, 2), (2, 0), (2, 0), (4, 1)]
