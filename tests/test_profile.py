"""Length statistics, histograms, word counts and label filters on hand-worked rows."""

from __future__ import annotations

import pytest

from stancekit.operators import profile as P
from stancekit.plans import corpus


def test_summary_of_a_short_column(spark):
    df = spark.createDataFrame([(v,) for v in (4, 1, None, 3, 2, 10)], "n int")
    r = P.summary_statistics(df, ["n"]).first()
    # Sorted: 1 2 3 4 10; positions 1, 2 and 3.
    assert (r["n"], r["nulls"], r["mean"], r["min"], r["max"]) == (5, 1, 4.0, 1.0, 10.0)
    assert (r["q25"], r["q50"], r["q75"]) == (2.0, 3.0, 4.0)
    assert r["std"] == pytest.approx(12.5 ** 0.5)


def test_quartiles_with_an_extreme_value(spark):
    df = spark.range(2001).selectExpr("if(id = 2000, -1e12, cast(id as double)) AS v")
    r = P.summary_statistics(df, ["v"]).first()
    assert (r["q25"], r["q50"], r["q75"]) == (499.0, 999.0, 1499.0)


def test_histogram_bins(spark):
    df = spark.createDataFrame([(v,) for v in (0, 1, 5, 9, 10)], "n int")
    rows = P.length_histogram(df, ["n"], bins=5).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [2, 0, 1, 0, 2]
    assert [(r["lower"], r["upper"]) for r in rows][:2] == [(0.0, 2.0), (2.0, 4.0)]


def test_top_words_break_ties_by_word(spark):
    df = spark.createDataFrame([("b a  b",), ("c a",), ("",), (None,)], "preprocessed_text string")
    top = P.top_words(P.word_frequencies(df), 2).collect()
    assert [tuple(r) for r in top] == [(1, "a", 2), (2, "b", 2)]


@pytest.fixture
def posts(spark, tmp_path):
    # Made-up posts: blank and null texts, an unknown class and a null one.
    rows = [(1, "s", "a longer text", 1, 2), (2, "s", "  ", 0, 0), (3, "t", None, 0, 1), (4, "t", "ten chars!", 0, 7), (5, "t", "another text", 0, None)]
    schema = "doc_id long, source string, text string, label long, review_label long"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "labelled_posts.parquet"))
    return str(tmp_path)


def test_label_filters(spark, posts):
    ids = lambda df: sorted(r["doc_id"] for r in df.collect())
    assert ids(corpus.prepare_training_rows(spark, posts)) == [1]
    assert ids(corpus.drop_missing(spark, posts)) == [1, 2, 4]
    assert ids(corpus.filter_valid_labels(spark, posts)) == [1, 2, 3]
    assert ids(corpus.filter_min_length(spark, posts)) == [1, 5]
    assert ids(corpus.head_rows(spark, posts, 2)) == [1, 2]
    assert [r["review_label"] for r in corpus.unexpected_labels(spark, posts).collect()] == [7]


def test_label_codes(spark, posts):
    assert {r["doc_id"]: r["class_id"] for r in corpus.encode_labels(spark, posts).collect()} == {1: 2, 2: 0, 3: 1, 4: -1, 5: -1}
    names = {r["doc_id"]: (r["review_name"], r["label_name"]) for r in corpus.decode_labels(spark, posts).collect()}
    assert names[1] == ("Positive", "positive") and names[4] == (None, "negative")
    assert {r["review_label"]: r["rows"] for r in corpus.label_distribution(spark, posts).collect()} == {0: 1, 1: 1, 2: 1, 7: 1, None: 1}


def test_missing_column_is_an_error(spark):
    with pytest.raises(ValueError, match="review_label"):
        corpus.prepare_rows(spark.createDataFrame([("a",)], "text string"))
