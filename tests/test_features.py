"""TF-IDF, vocabulary, sequences and word vectors on hand-written rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from stancekit.operators import features as X


def test_ngram_terms(spark):
    df = spark.createDataFrame([(1, "The red fox, the red_fox 1a!"), (2, "x"), (3, "Só bem")],
                               "doc_id long, text string")
    out = df.select("doc_id", X.ngram_terms_column(F.col("text"), ["the"]).alias("t"))
    got = {r["doc_id"]: r["t"] for r in out.collect()}
    assert got[1] == ["red", "fox", "red_fox", "1a", "red fox", "fox red_fox", "red_fox 1a"]
    assert got[2] == []
    assert got[3] == ["só", "bem", "só bem"]


def test_ngram_sql_matches_column(spark):
    df = spark.createDataFrame([(1, "a bb cc dd bb"), (2, "")], "doc_id long, text string")
    a = df.select("doc_id", X.ngram_terms_column(F.col("text"), ["dd"]).alias("t")).orderBy("doc_id").collect()
    b = df.selectExpr("doc_id", f"{X.ngram_terms_sql('text', ['dd'])} AS t").orderBy("doc_id").collect()
    assert [r["t"] for r in a] == [r["t"] for r in b]


def test_tfidf_fit_and_weights(spark):
    df = spark.createDataFrame([(1, "red fox"), (2, "red hen")], "doc_id long, text string")
    terms = df.select("doc_id", X.ngram_terms_column(F.col("text"), []).alias("terms"))
    vocab = X.tfidf_fit(terms, 30_000)
    idf = {r["term"]: r["idf"] for r in vocab.collect()}
    assert idf["red"] == 1.0
    assert math.isclose(idf["fox"], 1.405465, abs_tol=1e-6)
    idx = [r["term"] for r in vocab.orderBy("term_index").collect()]
    assert idx == sorted(idx)
    w = {(r["doc_id"], r["term"]): r["weight"] for r in X.tfidf_weights(terms, vocab).collect()}
    assert math.isclose(w[(1, "red")], 0.449436, abs_tol=1e-6)
    assert math.isclose(w[(1, "fox")], 0.631667, abs_tol=1e-6)
    assert math.isclose(w[(1, "red fox")], 0.631667, abs_tol=1e-6)


def test_tfidf_weights_exchange_numbers_and_merge_equal_keys(spark):
    df = spark.createDataFrame([(1, ["red", "fox"]), (1, ["red", "new"]), (2, ["new"]), (3, None), (None, ["fox"])],
                               "doc_id long, terms array<string>")
    vocab = spark.createDataFrame([("fox", 2.0), ("red", 1.5)], "term string, idf double")
    out = X.tfidf_weights(df, vocab, vocab_rows=2)
    got = {(r["doc_id"], r["term"]): r["weight"] for r in out.collect()}
    assert {k: round(v, 6) for k, v in got.items()} == {(1, "red"): 0.83205, (1, "fox"): 0.5547, (None, "fox"): 1.0}
    joined = {(r["doc_id"], r["term"]): r["weight"] for r in X.tfidf_weights(df, vocab, table_limit=1).collect()}
    assert joined.keys() == got.keys() and all(math.isclose(joined[k], got[k]) for k in got)
    # Terms stay where the texts are: what a task sorts or groups is a few numbers per text.
    plan = X.tfidf_weights(df, vocab, vocab_rows=2)._jdf.queryExecution().executedPlan().toString()
    exchanged = [line for line in plan.splitlines() if "Exchange" in line]
    assert len(exchanged) == 1 and "Window" not in plan and "Generate" not in plan
    assert X.tfidf_weights(df, vocab.limit(0), vocab_rows=0).count() == 0


def test_tfidf_pipeline_rows_have_unit_norm(spark):
    df = spark.createDataFrame([(1, "red fox red"), (2, "blue"), (3, "")], "doc_id long, text string")
    terms = df.select("doc_id", X.ngram_terms_column(F.col("text"), []).alias("terms"))
    t, idf = X.vocabulary_lists(X.tfidf_fit(terms, 10))
    out = X.tfidf_pipeline(t, idf, "text", []).transform(df).collect()
    norms = {r["doc_id"]: float(r["features"].norm(2)) for r in out}
    assert math.isclose(norms[1], 1.0) and math.isclose(norms[2], 1.0) and norms[3] == 0.0


def test_tfidf_fit_caps_terms_with_ties_by_term(spark):
    df = spark.createDataFrame([(1, "bb aa cc"), (2, "bb")], "doc_id long, text string")
    terms = df.select("doc_id", X.ngram_terms_column(F.col("text"), []).alias("terms"))
    kept = sorted(r["term"] for r in X.tfidf_fit(terms, 3).collect())
    assert kept == ["aa", "aa cc", "bb"]


def test_vocabulary_and_sequences(spark):
    df = spark.createDataFrame([(1, "b a b"), (2, "c a b"), (3, "")], "doc_id long, text string")
    vocab = X.build_vocabulary(df, "text", 4)
    assert {r["word"]: r["token_id"] for r in vocab.collect()} == {"<PAD>": 0, "<UNK>": 1, "b": 2, "a": 3}
    seqs = {r["doc_id"]: r["token_ids"] for r in X.encode_sequences(df, vocab).collect()}
    assert seqs == {1: [2, 3, 2], 2: [1, 3, 2], 3: []}


def test_word_vectors_matrix_and_pooling(spark):
    raw = spark.createDataFrame(
        [(1, "a", [1.0, 1.0]), (2, "b", [2.0, 0.0]), (3, "a", [3.0, 3.0]), (4, "c", [9.0])],
        "line_no long, word string, vector array<float>")
    vectors, report = X.scan_word_vectors(raw, 2)
    assert {r["word"]: list(r["vector"]) for r in vectors.collect()} == {"a": [3.0, 3.0], "b": [2.0, 0.0]}
    rep = report.first()
    assert rep["rejected_lines"] == 1 and rep["conflicting_words"] == 1
    vocab = spark.createDataFrame([("<PAD>", 0), ("<UNK>", 1), ("a", 2), ("z", 3)], "word string, token_id int")
    matrix = X.embedding_matrix(vocab, vectors, 2)
    m = {r["token_id"]: list(r["vector"]) for r in matrix.collect()}
    assert m == {0: [0.0, 0.0], 1: [0.0, 0.0], 2: [3.0, 3.0], 3: [0.0, 0.0]}
    seqs = spark.createDataFrame([(1, [2, 3]), (2, [])], "doc_id long, token_ids array<int>")
    pooled = {r["doc_id"]: r["vector"] for r in X.embed_documents(seqs, matrix, 2).collect()}
    assert pooled == {1: [1.5, 1.5], 2: [0.0, 0.0]}


def test_read_word_vector_text_last_line_wins(spark, tmp_path):
    path = tmp_path / "vectors.txt"
    # Made-up vectors in the published 'word v1 ... vD' layout, with a repeat and a short line.
    path.write_text("a 1 2\nb 3 4\n\na 5 6\nc 7\n")
    raw = X.read_word_vector_text(spark, str(path))
    vectors, report = X.scan_word_vectors(raw, 2)
    assert {r["word"]: list(r["vector"]) for r in vectors.collect()} == {"a": [5.0, 6.0], "b": [3.0, 4.0]}
    assert report.first()["rejected_lines"] == 1


def test_pooled_text_vectors_equal_ids_then_pooling(spark):
    df = spark.createDataFrame([(1, "A b zz"), (2, ""), (3, "zz zz")], "doc_id long, text string")
    vocab = spark.createDataFrame([("<PAD>", 0), ("<UNK>", 1), ("a", 2), ("b", 3), ("zz", 4)],
                                  "word string, token_id int")
    vectors = spark.createDataFrame([("a", [1.0, 2.0]), ("b", [3.0, 4.0])], "word string, vector array<float>")
    fused = {r["doc_id"]: r["vector"] for r in X.pooled_text_vectors(df, vocab, vectors, dim=2).collect()}
    matrix = X.embedding_matrix(vocab, vectors, 2)
    staged = {r["doc_id"]: r["vector"] for r in X.embed_documents(X.encode_sequences(df, vocab), matrix, 2).collect()}
    assert fused == staged == {1: [4 / 3, 2.0], 2: [0.0, 0.0], 3: [0.0, 0.0]}


def test_joined_and_looked_up_ids_are_equal(spark):
    df = spark.createDataFrame([(1, "b a b"), (2, "c  A"), (3, ""), (4, None)], "doc_id long, text string")
    vocab = X.build_vocabulary(df, "text", 4)
    found = [sorted(map(tuple, (([r["doc_id"], tuple(r["token_ids"])] for r in X.encode_sequences(df, vocab, table_limit=n).collect()))))
             for n in (0, 100)]
    assert found[0] == found[1] == [(1, (3, 2, 3)), (2, (1, 2)), (3, ()), (4, ())]


def test_counts_without_a_part_equal_a_fit_on_the_rest(spark):
    rows = [(1, 0, ["a", "b", "a"]), (2, 0, ["c"]), (3, 1, ["a", "c", "c"]), (4, 2, []), (5, 2, ["d", "a"])]
    df = spark.createDataFrame(rows, "doc_id long, part int, terms array<string>")
    counts = X.TermCounts(df, "part")
    for part in (0, 1, 2):
        rest = df.where(F.col("part") != part)
        for size in (2, 100):
            assert sorted(counts.without(part, size).collect()) == sorted(X.tfidf_fit(rest, size).collect())


def test_mean_vectors_of_long_and_empty_texts(spark, monkeypatch):
    monkeypatch.setattr(X, "WORDS_AT_ONCE", 3)
    df = spark.createDataFrame([(1, ["a"] * 7 + ["z"]), (2, []), (3, None)], "doc_id long, w array<string>")
    table = spark.createDataFrame([("a", [1.0, 2.0])], "word string, vector array<float>")
    got = {r["doc_id"]: r["vector"] for r in X.mean_word_vectors(df, "w", table, dim=2).collect()}
    assert got == {1: [0.875, 1.75], 2: [0.0, 0.0], 3: [0.0, 0.0]}


def test_terms_are_counted_before_they_are_exchanged(spark):
    rows = [(1, "x", ["a", "b", "a", None]), (2, "x", ["a"]), (3, None, ["b", "b"]), (4, "y", []), (5, "y", None)]
    df = spark.createDataFrame(rows, "doc_id long, source string, terms array<string>").coalesce(1)
    found = X.term_statistics(df, by=("source",))
    assert sorted(map(tuple, found.collect()), key=str) == [("x", "a", 3, 2), ("x", "b", 1, 1), (None, "b", 2, 1)]
    # No row per occurrence: a repeated text adds nothing to what leaves its task.
    assert "Generate" not in found._jdf.queryExecution().executedPlan().toString()
    assert X.batch_counts(df.unionByName(df).coalesce(1)).count() == 2
