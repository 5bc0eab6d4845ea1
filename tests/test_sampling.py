"""Exact-size samples, stratified splits, quotas and folds."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from stancekit.operators import sampling as W


@pytest.fixture
def classes(spark):
    # 50, 30 and 20 rows of classes 0, 1, 2
    rows = [(i, 0) for i in range(50)] + [(100 + i, 1) for i in range(30)] + [(200 + i, 2) for i in range(20)]
    return spark.createDataFrame(rows, "doc_id long, review_label bigint")


def per_class(df, col="review_label"):
    return {r[col]: r["count"] for r in df.groupBy(col).count().collect()}


def test_quota_rules():
    assert W.class_quotas({0: 50, 1: 30, 2: 20}, 7) == {0: 4, 1: 2, 2: 1}
    assert W.class_quotas({0: 98, 1: 1, 2: 1}, 10) == {0: 8, 1: 1, 2: 1}
    assert W.largest_remainder({0: 1, 1: 1, 2: 1}, 2) == {0: 1, 1: 1, 2: 0}


def test_sample_n_exact_and_partition_independent(spark, classes):
    a = {r["doc_id"] for r in W.sample_n(classes, 17, seed=7).collect()}
    b = {r["doc_id"] for r in W.sample_n(classes.repartition(5), 17, seed=7).collect()}
    c = {r["doc_id"] for r in W.sample_n(classes, 17, seed=8).collect()}
    assert len(a) == 17 and a == b and a != c
    assert W.sample_n(classes, 1000).count() == 100


def test_sample_fraction_rounds_half_to_even(spark, classes):
    assert W.sample_fraction(classes, 0.125).count() == 12  # 12.5 -> 12
    assert W.sample_fraction(classes, 0.135).count() == 14


def test_stratified_split_counts(spark, classes):
    out = W.stratified_split(classes, "review_label", 0.2, 42)
    assert out.count() == 100
    assert per_class(out.where("split = 'test'")) == {0: 10, 1: 6, 2: 4}


def test_stratified_split_largest_remainder(spark):
    rows = [(i, i % 3) for i in range(10)]  # 4, 3, 3 rows; ceil(2) test rows
    out = W.stratified_split(spark.createDataFrame(rows, "doc_id long, c int"), "c", 0.2, 1)
    assert per_class(out.where("split = 'test'"), "c") == {0: 1, 1: 1}


def test_train_val_test_split(spark, classes):
    out = W.train_val_test_split(classes, "review_label")
    got = {(r["review_label"], r["split"]): r["count"] for r in out.groupBy("review_label", "split").count().collect()}
    assert got == {(0, "train"): 35, (1, "train"): 21, (2, "train"): 14, (0, "validation"): 5,
                   (1, "validation"): 3, (2, "validation"): 2, (0, "test"): 10, (1, "test"): 6, (2, "test"): 4}


def test_subsample_quota_sample_folds(spark, classes):
    assert per_class(W.stratified_subsample(classes, "review_label", 0.1)) == {0: 5, 1: 3, 2: 2}
    assert per_class(W.quota_sample(classes, "review_label", 7)) == {0: 4, 1: 2, 2: 1}
    assert W.quota_sample(classes, "review_label", 100).count() == 100
    folds = W.stratified_folds(classes, "review_label", 3)
    got = {(r["review_label"], r["fold"]): r["count"] for r in folds.groupBy("review_label", "fold").count().collect()}
    assert [got[(0, f)] for f in range(3)] == [17, 17, 16]
    assert [got[(2, f)] for f in range(3)] == [7, 7, 6]


def test_class_weights(spark):
    rows = [(i, 0) for i in range(6)] + [(10 + i, 1) for i in range(3)] + [(20, 2)]
    w = {r["c"]: r["weight"] for r in W.class_weights(spark.createDataFrame(rows, "doc_id long, c int"), "c").collect()}
    assert [round(w[k], 6) for k in range(3)] == [0.555556, 1.111111, 3.333333]


def test_training_batches_pad_to_batch_longest(spark):
    rows = [(i, list(range(1, 1 + i % 5))) for i in range(70)]
    enc = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    out = W.training_batches(enc, 32, epochs=2).collect()
    assert len(out) == 140
    for epoch in (0, 1):
        batches = {}
        for r in out:
            if r["epoch"] == epoch:
                batches.setdefault(r["batch_id"], []).append(r)
        assert sorted(len(b) for b in batches.values()) == [6, 32, 32]
        for b in batches.values():
            width = max(r["length"] for r in b)
            assert all(len(r["padded"]) == width and r["padded"][r["length"]:] == [0] * (width - r["length"])
                       for r in b)


def test_rank_needs_no_single_partition_window(spark, classes):
    plan = W.stratified_split(classes, "review_label")._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert math.isfinite(1.0)


def test_null_class_rows_do_not_break_splits(spark):
    rows = [(i, i % 2 if i % 5 else None) for i in range(20)]
    df = spark.createDataFrame(rows, "doc_id long, c int")
    out = W.stratified_split(df, "c", 0.2, 3)
    assert out.count() == 20
    assert W.stratified_folds(df, "c", 3).count() == 20


def test_samples_are_the_first_rows_in_hash_order(spark):
    rows = [(i // 2, (i // 2) % 4 if i % 11 else None) for i in range(600)]  # repeated keys and a null class
    df = spark.createDataFrame(rows, "doc_id long, c int")
    ranked = W.hash_rank(df, "doc_id", 5).where("_rank <= 101").drop("_rank")
    assert sorted(r["doc_id"] for r in W.sample_n(df, 101, 5).collect()) == sorted(r["doc_id"] for r in ranked.collect())
    limits = {0: 10, 1: 0, 2: 1000, 3: 33, None: 7}
    sizes = per_class(df, "c")
    got = per_class(W.first_in_hash_order(df, "doc_id", 5, limits, "c"), "c")
    assert got == {c: min(n, sizes[c]) for c, n in limits.items() if n}
    assert W.sample_n(df, 0).count() == 0 and W.sample_n(df.where("false"), 5).count() == 0


def test_samples_exchange_no_text_but_that_of_one_bucket(spark):
    df = spark.range(5000).selectExpr("id div 10 AS doc_id", "concat('text ', id) AS text")
    plan = W.sample_n(df, 2505)._jdf.queryExecution().optimizedPlan().toString()
    ranked = plan[plan.index("Window"):]
    assert plan.count("Window [") == 1 and re.search(r"Filter .* = \d+\)", ranked)
