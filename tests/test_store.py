"""Stored models score texts exactly as before storing, and held-out scores never see their rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from stancekit.operators import training as TR
from stancekit.plans import training as PT

# A made-up corpus: each class has its own cue words among shared filler.
CUES = [["sour", "grim"], ["plain", "usual"], ["sweet", "bright"]]
FILLER = ["table", "river", "paper", "window", "seven"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rnd, path = random.Random(4), str(tmp_path_factory.mktemp("tables"))

    def text(k):
        words = rnd.sample(FILLER, 3) + rnd.sample(CUES[k], 2)
        rnd.shuffle(words)
        return " ".join(words)

    posts = [(i, "abB"[i // 3 % 3], text(i % 3), i % 2, i % 3) for i in range(90)]
    posts.append((90, "a", "123 !", 0, 0))  # empty once cleaned
    tables = {
        "labelled_posts": (posts, "doc_id long, source string, text string, label int, review_label long"),
        "stop_words": ([("the",)], "word string"),
        "noun_lemmas": ([("river",), ("table",)], "lemma string"),
        "lemma_exceptions": ([("geese", "goose")], "form string, lemma string"),
        "word_vectors": ([(i, w, [float(w in c) for c in CUES]) for i, w in enumerate(sum(CUES, FILLER))],
                         "line_no long, word string, vector array<float>"),
        "short_posts": ([(1, "Sweet RIVERS bright"), (2, "grim sour"), (2, "grim sour"), (3, " \t"), (4, "zzz")],
                        "id long, text string"),
        "star_reviews": ([("r1", "b", 5.0, "sweet bright", "2010-12-31 23:59:59"), ("r1", "b", 5.0, "sweet bright", "2010-12-31 23:59:59"),
                          ("r2", "b", None, None, "2010-01-01 00:00:00"), ("r3", "B", 1.0, "grim", "2011-01-01 00:00:00")],
                         "review_id string, business_id string, stars double, text string, date string"),
    }
    for name, (rows, schema) in tables.items():
        df = spark.createDataFrame(rows, schema)
        df = df.withColumn("date", F.col("date").cast("timestamp_ntz")) if "date" in df.columns else df
        df.write.parquet(f"{path}/{name}.parquet")
    return path


def rows(df):
    return sorted(map(repr, df.collect()))


def test_leave_source_out(spark, folder):
    got = {r["source"]: r for r in PT.leave_source_out(spark, folder).collect()}
    posts = spark.read.parquet(f"{folder}/labelled_posts.parquet")
    sizes = {r["source"]: r["count"] for r in posts.groupBy("source").count().collect()}
    assert {s: (r["train_rows"], r["test_rows"]) for s, r in got.items()} == {s: (91 - n, n) for s, n in sizes.items()}
    assert set(got) == {"a", "b", "B"} and all(r["accuracy"] > 0.9 for r in got.values())


def test_one_source_has_nothing_to_train_on(spark, tmp_path):
    spark.createDataFrame([(1, "a", "x y", 0, 1)], "doc_id long, source string, text string, label int, review_label long").write.parquet(
        f"{tmp_path}/labelled_posts.parquet")
    spark.createDataFrame([("the",)], "word string").write.parquet(f"{tmp_path}/stop_words.parquet")
    assert [tuple(r) for r in PT.leave_source_out(spark, str(tmp_path)).collect()] == [("a", 0, 1, None, None)]


def test_a_class_absent_from_training_gets_no_chance(spark):
    df = spark.createDataFrame([(i, "a b" if i % 2 else "c d", 2 * (i % 2), i // 10) for i in range(20)] + [(20, "e", 1, 1)],
                               "doc_id long, text string, review_label int, part int")
    scored = TR.PartedCorpus(df, F.col("part"), []).predict_each().collect()
    outside = [r["probabilities"] for r in scored if r["part"] == 1]
    assert all(p[1] == 0.0 and abs(sum(p) - 1) < 1e-9 for p in outside)


def test_suspect_labels_put_a_wrong_label_first(spark, folder, tmp_path):
    posts = spark.read.parquet(f"{folder}/labelled_posts.parquet").where("doc_id < 90")
    wrong = F.when(F.col("doc_id") == 8, 0).otherwise(F.col("review_label")).cast("long")
    posts.withColumn("review_label", wrong).write.parquet(f"{tmp_path}/labelled_posts.parquet")
    spark.createDataFrame([("the",)], "word string").write.parquet(f"{tmp_path}/stop_words.parquet")
    got = {r["doc_id"]: r for r in PT.suspect_labels(spark, str(tmp_path)).collect()}
    assert len(got) == 90 and got[8]["rank"] == 1 and got[8]["suggested_label"] == 2


def test_held_out_report_adds_up(spark, folder):
    got = {r["row_name"]: r for r in PT.held_out_report(spark, folder).collect()}
    assert len(got) == 6 and got["accuracy"]["support"] == 19 and got["accuracy"]["as_neutral"] is None
    classes = [got[n] for n in ("Negative", "Neutral", "Positive")]
    assert all(r["as_negative"] + r["as_neutral"] + r["as_positive"] == r["support"] for r in classes)
    assert got["macro avg"]["f1"] > 0.8
