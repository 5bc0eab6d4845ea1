"""Physical-plan properties that keep jobs scalable."""

from __future__ import annotations

from pyspark.sql import functions as F

from stancekit.operators import cleaning as C
from stancekit.operators import features as X
from stancekit.operators import sampling as W
from stancekit.session import spread


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_is_one_narrow_projection(spark):
    nouns = spark.createDataFrame([("cat",)], "lemma string")
    exc = spark.createDataFrame([("geese", "goose")], "form string, lemma string")
    stops = spark.createDataFrame([("the",)], "word string")
    df = spark.createDataFrame([(i, f"the cats {i}") for i in range(50)], "doc_id long, text string").repartition(8)
    plan = executed(C.clean_corpus(df, "text", "doc_id", nouns, exc, stops))
    # Only the test's own repartition; cleaning adds no exchange, join or Python stage.
    assert plan.count("Exchange") == 1
    assert "Join" not in plan and "Python" not in plan


def test_tfidf_fit_shuffles_by_term_only(spark):
    df = spark.createDataFrame([(i, f"w{i % 7} w{i % 3} shared") for i in range(40)], "doc_id long, text string")
    terms = df.select("doc_id", X.ngram_terms_column(F.col("text"), []).alias("terms"))
    plan = executed(X.term_statistics(terms))
    assert "hashpartitioning(doc_id" not in plan
    assert "hashpartitioning(term" in plan


def test_exact_rank_has_no_single_partition_window_over_rows(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(300)], "doc_id long, c int")
    plan = executed(W.stratified_split(df, "c"))
    window_parts = [line for line in plan.splitlines() if "Window [row_number()" in line]
    assert window_parts and all("_b" in line for line in window_parts)


def test_spread_only_touches_under_split_inputs(spark):
    cores = spark.sparkContext.defaultParallelism
    one = spark.range(100).coalesce(1)
    many = spark.range(100).repartition(cores * 2)
    assert spread(one).rdd.getNumPartitions() == cores
    assert spread(many).rdd.getNumPartitions() == cores * 2


def test_results_do_not_depend_on_input_partitioning(spark):
    nouns = spark.createDataFrame([("cat",), ("box",)], "lemma string")
    stops = spark.createDataFrame([("the",)], "word string")
    # Made-up texts with repeats, an empty text and a null.
    rows = [(i, ["The cats sat", "boxes of cats", "", None, "the box the box"][i % 5]) for i in range(60)]
    base = spark.createDataFrame(rows, "doc_id long, text string")
    outs = []
    for parts in (1, 7):
        df = base.repartition(parts)
        cleaned = sorted(C.clean_corpus(df, "text", "doc_id", nouns, None, stops).select(
            "doc_id", "preprocessed_text").collect())
        terms = df.select("doc_id", X.ngram_terms_column(F.col("text"), ["the"]).alias("terms"))
        vocab = sorted(X.tfidf_fit(terms, 5).collect())
        outs.append((cleaned, vocab))
    assert outs[0] == outs[1]
