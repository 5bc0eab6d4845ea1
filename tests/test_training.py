"""Training jobs: learning on planted cue words, optimality, model store round trip."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from stancekit.operators import training as TR

# Made-up corpus: each class has its own cue words mixed with shared filler.
CUE = {0: ["dreadful", "grim", "sour"], 1: ["plain", "middling", "so"], 2: ["joyful", "bright", "sweet"]}
FILLER = ["the", "table", "river", "paper", "window", "green", "seven", "walk"]


@pytest.fixture(scope="module")
def corpus(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(240):
        y = i % 3
        words = rnd.sample(FILLER, 4) + rnd.sample(CUE[y], 2)
        if i % 10 == 0:  # some rows carry a misleading cue
            words.append(CUE[(y + 1) % 3][0])
        rnd.shuffle(words)
        rows.append((i, " ".join(words), y))
    return spark.createDataFrame(rows, "doc_id long, text string, review_label bigint").cache()


def test_logistic_beats_majority_and_reaches_optimum(spark, corpus):
    clf = TR.train_text_classifier(corpus, [], c=1.0, max_iter=300)
    scored = clf.score(corpus).join(corpus.select("doc_id", "review_label"), "doc_id")
    acc = scored.agg(F.avg((F.col("predicted_label") == F.col("review_label")).cast("double"))).first()[0]
    assert acc > 0.9
    probs = [sum(r["probabilities"]) for r in scored.select("probabilities").collect()]
    assert all(abs(p - 1) < 1e-9 for p in probs)
    from pyspark.ml import PipelineModel
    features = PipelineModel(stages=clf.pipeline.stages[:-1])
    data = features.transform(corpus.withColumn("_label", F.col("review_label").cast("double")))
    data = TR.with_class_weights(data, "review_label")
    best = TR.objective(data, clf.model, "_label", "_w", 1.0)
    # A fit stopped early must not reach a lower objective than the converged one.
    looser = TR.fit_logistic(data, "features", "_label", "_w", c=1.0, max_iter=5)
    assert best <= TR.objective(data, looser, "_label", "_w", 1.0) + 1e-9


def test_tuning_grid_is_seeded_subset():
    grid = TR.tuning_grid(42)
    assert len(set(grid)) == 6 and grid == TR.tuning_grid(42)
    assert all(it in (300, 500, 700) for _, it in grid)


def test_network_learns_pooled_vectors(spark):
    from pyspark.ml.linalg import Vectors
    rnd = random.Random(5)
    rows = [(float(y), Vectors.dense([rnd.gauss(y, 0.3), rnd.gauss(-y, 0.3)])) for y in (0, 1, 2) for _ in range(40)]
    df = spark.createDataFrame(rows, ["_label", "features"])
    model = TR.fit_mlp(df, "features", "_label", [2, 8, 3], max_iter=200)
    m = TR.network_metrics(model, df, "features", "_label")
    assert m["accuracy"] > 0.8


def test_pooled_vectors_take_whole_texts(spark, tmp_path):
    from stancekit.plans import training as PT
    folder = str(tmp_path)
    text = " ".join(["good"] * 200 + ["bad"] * 200)
    spark.createDataFrame([(1, "star", text, 1, 2)], "doc_id long, source string, text string, label int, review_label long").write.parquet(
        f"{folder}/labelled_posts.parquet")
    spark.createDataFrame([(1, "good", [1.0, 0.0]), (2, "bad", [0.0, 1.0])], "line_no long, word string, vector array<float>").write.parquet(
        f"{folder}/word_vectors.parquet")
    assert PT.pooled_vectors(spark, folder, dim=2).first()["features"].toArray().tolist() == [0.5, 0.5]


def test_scores_equal_intercept_plus_weighted_coefficients(spark, corpus):
    """Brute force: logits_k = b_k + sum_t weight_t * coef_k,t over the long TF-IDF form."""
    import math

    from stancekit.operators import features as X
    clf = TR.train_text_classifier(corpus, [], max_iter=50)
    vocab = spark.createDataFrame([(t, i, v) for i, (t, v) in enumerate(zip(clf.terms, clf.idf))],
                                  "term string, term_index int, idf double")
    terms = corpus.select("doc_id", X.ngram_terms_column(F.col("text"), []).alias("terms"))
    weights = X.tfidf_weights(terms, vocab).collect()
    coef = {(r["class_id"], r["term"]): r["coefficient"] for r in clf.coefficients(spark).collect()}
    b = clf.intercepts()
    logits = {}
    for r in weights:
        row = logits.setdefault(r["doc_id"], list(b))
        for k in range(3):
            row[k] += r["weight"] * coef[(k, r["term"])]
    for r in clf.score(corpus).collect():
        z = logits[r["doc_id"]]
        m = max(z)
        e = [math.exp(x - m) for x in z]
        probs = [x / sum(e) for x in e]
        assert r["predicted_label"] == z.index(m)
        assert all(abs(p - q) < 1e-9 for p, q in zip(probs, r["probabilities"]))


def test_encoder_head_separates_classes(spark, tmp_path):
    from stancekit.plans import training as PT
    rnd = random.Random(11)
    rows = []
    for i in range(300):
        y = i % 3
        vec = [rnd.gauss(3.0 if d == y else 0.0, 0.4) for d in range(4)]
        rows.append((i, vec, y))
    rows.append((999, None, 1))  # a row without a vector is left out
    folder = str(tmp_path)
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(
        f"{folder}/embeddings.parquet")
    coef = {(r["class_id"], r["feature"]): r["coefficient"] for r in PT.train_encoder_head(spark, folder).collect()}
    assert len(coef) == 12
    right = sum(1 for _, vec, y in rows[:-1]
                if max(range(3), key=lambda k: sum(coef[(k, d)] * vec[d] for d in range(4))) == y)
    assert right / 300 > 0.9


def test_early_stopping_history(spark):
    from pyspark.ml.linalg import Vectors
    rnd = random.Random(7)
    def make(n):
        return spark.createDataFrame(
            [(float(y), Vectors.dense([rnd.gauss(y, 0.5), rnd.gauss(-y, 0.5)])) for y in (0, 1, 2) for _ in range(n)],
            ["_label", "features"])

    model, history = TR.train_early_stopping(make(30), make(10), "features", "_label", [2, 6, 3],
                                             round_iters=5, max_rounds=8)
    assert 1 <= len(history) <= 8 and sum(1 for h in history if h[4]) == 1
    assert [h[5] for h in history[:-1]] == [False] * (len(history) - 1)
    assert model is not None


def test_network_on_a_small_sample_reads_only_the_sample(spark, monkeypatch):
    # A few of many rows: the merged tasks of the fit must start from kept rows.
    from pyspark.ml.functions import array_to_vector
    df = spark.range(2000, numPartitions=8).where("id % 50 = 0").select(
        array_to_vector(F.array((F.col("id") % 100).cast("double"))).alias("features"),
        (F.col("id") % 100 / 50).cast("int").cast("double").alias("_label"))
    merged = []
    sized = TR.sized_for_training
    monkeypatch.setattr(TR, "sized_for_training", lambda d, *a: merged.append(d.storageLevel.useMemory) or sized(d, *a))
    TR.fit_mlp(df, "features", "_label", [1, 2, 2], max_iter=2)
    assert merged == [True]


def test_network_rows_spread_over_the_cores(spark):
    df = spark.range(40_000, numPartitions=8)
    assert TR.sized_for_training(df, 40_000, TR.NETWORK_ROWS_PER_CORE).rdd.getNumPartitions() == 4
    assert TR.sized_for_training(df, 40_000).rdd.getNumPartitions() == 1
