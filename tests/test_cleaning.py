"""Cleaning expressions and the lemma / stop-word stage on hand-written rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stancekit.functions import text as T
from stancekit.operators import cleaning as C

SURFACE_CASES = [
    ("Nice \U0001F600 lamp!!! 10/10", "nice lamp"),
    ("see https://a.example/x?y=1 or www.b.example now", "see or now"),
    ("HTTP://A.EXAMPLE", "httpaexample"),
    ("warm<br />cold", "warmcold"),
    ('<a href="http://a.example">link</a> ok', "a href ok"),
    ("a<b\rc>d<e\nf>g", "ade fg"),
    ("fish &amp; chips", "fish amp chips"),
    ("Café don't", "caf dont"),
    (" a b\tc　d ", "a b cd"),
    ("中文 123", ""),
    (None, ""),
]


def test_clean_surface_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(SURFACE_CASES)], "id int, t string")
    got = {r["id"]: r["c"] for r in df.select("id", T.clean_surface(F.col("t")).alias("c")).collect()}
    assert [got[i] for i in range(len(SURFACE_CASES))] == [e for _, e in SURFACE_CASES]


def test_single_steps(spark):
    df = spark.createDataFrame([("x  y  z ",)], "t string")
    r = df.select(T.normalize_whitespace(F.col("t")).alias("n"), T.keep_letters(F.lit("Café 1")).alias("k"),
                  T.strip_emoji(F.lit("aⓂb‍c")).alias("e")).first()
    assert r["n"] == "x y z"
    assert r["k"] == "Caf "
    assert r["e"] == "abc"


def test_keep_letters_drops_all_but_ascii_letters_and_white_space(spark):
    points = [c for c in range(1, 0x110000) if not 0xD800 <= c <= 0xDFFF]
    kept = "".join(chr(c) for c in points if chr(c).isspace() or (chr(c).isascii() and chr(c).isalpha()))
    texts = ["".join(map(chr, points[k:k + 5000])) for k in range(0, len(points), 5000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, t string").select("id", T.keep_letters(F.col("t"))).collect()
    assert "".join(r[1] for r in sorted(rows)) == kept
    # A class that says what doesn't match takes several times as long.
    assert not T.NON_LETTER_PATTERN.startswith("[^")


def test_tokenize_splits_contractions_and_blank(spark):
    df = spark.createDataFrame([(1, "We CANNOT  gonna　stop"), (2, "   "), (3, None)], "id int, t string")
    got = {r["id"]: r["w"] for r in df.select("id", T.tokenize_words(F.col("t")).alias("w")).collect()}
    assert got[1] == ["we", "can", "not", "gon", "na", "stop"]
    assert got[2] == [] and got[3] == []


def test_is_nonblank_uses_python_whitespace(spark):
    df = spark.createDataFrame([(" 　\t",), ("", ), (None,), (" x",)], "t string")
    assert [r[0] for r in df.select(T.is_nonblank(F.col("t"))).collect()] == [False, False, False, True]


@pytest.fixture
def lexicon(spark):
    nouns = spark.createDataFrame([(w,) for w in ["cat", "box", "city", "goose", "leaf", "man"]], "lemma string")
    exc = spark.createDataFrame([("geese", "goose")], "form string, lemma string")
    return nouns, exc


def test_lemmatize_rules_and_exceptions(spark, lexicon):
    nouns, exc = lexicon
    df = spark.createDataFrame([(1, "cats boxes cities geese running"), (2, "leaves men"), (3, None)],
                               "id long, t string")
    words = df.select("id", T.split_whitespace(F.lower(F.col("t"))).alias("w"))
    out = C.lemmatize_words(words, "w", "lem", nouns, exc, key="id")
    got = {r["id"]: " ".join(r["lem"]) for r in out.collect()}
    assert got == {1: "cat box city goose running", 2: "leaf man", 3: ""}


def test_lemma_is_the_first_shortest_noun_and_looked_up_once(spark):
    nouns, exc = ["as", "axe", "ax", "axis", "man", "men", "gas", "gase"], {"axes": ["axe", "axis"], "buses": ["none"]}
    words = ["axes", "buses", "men", "man", "ass", "gases", "s", None]
    lemma = C.lemma_column(F.col("w"), nouns, exc)
    df = spark.createDataFrame(list(enumerate(words)), "i int, w string")
    assert [r[0] for r in df.orderBy("i").select(lemma).collect()] == ["axe", "buses", "men", "man", "as", "gas", "s", None]
    assert str(C.lemma_column(F.col("w"), ["zebra"], {})).count("zebra") == 1


def test_remove_stopwords_keeps_order_and_repeats(spark):
    stops = spark.createDataFrame([("the",), ("a",)], "word string")
    df = spark.createDataFrame([(1, ["The", "cat", "the", "cat", "A", "dog"])], "id long, w array<string>")
    out = C.remove_stopwords(df, "w", "kept", stops, key="id").first()
    assert out["kept"] == ["cat", "cat", "dog"]


def test_clean_corpus_passes_columns_and_null(spark, lexicon):
    nouns, exc = lexicon
    stops = spark.createDataFrame([("the",), ("is",)], "word string")
    df = spark.createDataFrame([(1, "The cats IS <b>here</b>", 7), (2, None, 8), (3, "", 9)],
                               "doc_id long, text string, label int")
    out = C.clean_corpus(df, "text", "doc_id", nouns, exc, stops)
    assert out.columns == ["doc_id", "text", "label", "preprocessed_text"]
    got = {r["doc_id"]: (r["label"], r["preprocessed_text"]) for r in out.collect()}
    assert got == {1: (7, "cat here"), 2: (8, ""), 3: (9, "")}


def test_clean_corpus_plan_has_no_python(spark, lexicon):
    nouns, exc = lexicon
    stops = spark.createDataFrame([("the",)], "word string")
    df = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    plan = C.clean_corpus(df, "text", "doc_id", nouns, exc, stops)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
