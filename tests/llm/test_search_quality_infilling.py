"""Search against SQL and plain scoring, quality on held-out texts, and fill-in-the-middle round trips."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from stancekit.llm import infilling, quality, queries, search
from tests.oracle import assert_same_rows, duckdb_views, rows_of_spark, rows_of_sql

WORDS = ["Red", "fox", "über", "7", "hen", "owl", "bee", "ant"]


def test_search_equals_sql(spark, small):
    got = queries.benchmark_neighbours(spark, small)
    with duckdb_views(small) as con:
        assert_same_rows(rows_of_spark(got, got.columns), rows_of_sql(con, search.TOP_DOCUMENTS_SQL, got.columns))


def plain_search(docs, items, size):
    """Score every document for every item."""
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))
    words = [(k, terms(t)) for k, t in docs]
    filled = sum(1 for _, w in words if w)
    length = sum(len(w) for _, w in words)
    having = Counter(t for _, w in words for t in set(w))
    out = []
    for item, text in items:
        found = []
        for key, own in words:
            score = 0
            for t in set(terms(text)) & set(own):
                n = having[t]
                share = 10 + 90 * len(own) * filled // length
                score += int(1000 * np.log((2 * filled + 2) / (2 * n + 1))) * (10**9 * own.count(t) // (1000 * own.count(t) + 8 * share))
            if score > 0:
                found.append((-score, key))
        out += [(item, rank + 1, key, -score) for rank, (score, key) in enumerate(sorted(found)[:size])]
    return sorted(out)


def test_search_over_blocks_and_passes_equals_plain_scoring(spark, monkeypatch):
    rnd = random.Random(8)
    docs = [(i, rnd.choice([" ", "-\n"]).join(rnd.choices(WORDS, [9, 8, 6, 4, 3, 2, 1, 1], k=rnd.choice([1, 3, 3, 20])))) for i in range(3000)]
    docs += [(3000, None), (3001, ""), (3002, "?!"), (3003, docs[0][1]), (3004, "bee " * 3000)]
    items = [("a", "red FOX"), ("b", "bee ant über"), ("c", None), ("d", "zzz"), ("e", "red fox über 7 hen owl bee ant"), ("f", "Red")]
    found = spark.createDataFrame(docs, "doc_id long, text string").withColumn("key", F.lit(1)).repartition(2)
    monkeypatch.setattr(search, "TERMS_AT_ONCE", 5)
    got = search.top_documents(found, spark.createDataFrame(items, "item_id string, text string"), size=4)
    assert sorted(map(tuple, got.collect())) == plain_search(docs, items, 4)


def test_bounds_reject_blocks_before_unpacking():
    """A rare term decides: blocks of the common one are hardly unpacked."""
    n = search.BLOCK * 20
    rare = np.arange(0, n, 997)
    doc = np.concatenate((np.arange(n), rare))
    term = np.repeat([0, 1], [n, len(rare)])
    corpus = search.Statistics(n, 10 * n, np.array([1, 9000]))
    many = np.ones(len(doc), np.int64)
    many[n:n + 3] = 9
    index = search.Index(term, doc, many, np.full(n, 10), corpus)
    unpacked = []
    plain = index.unpack
    index.unpack = lambda row, block: (unpacked.append(row), plain(row, block))[1]
    best = search.Best(3)
    index.search(np.array([0, 1]), np.arange(n), best)
    assert best.keys.tolist() == rare[:3].tolist()
    assert unpacked.count(0) <= 6


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([("a", "x")], "item_id string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert search.top_documents(docs, items).count() == 0
    assert search.top_documents(items.select(F.lit(1).alias("doc_id"), "text"), items.limit(0)).count() == 0
    assert quality.judge_quality(docs, quality.fit_from_labels(docs, labels)).count() == 0
    assert infilling.fill_in_middle(docs).count() == 0


def test_quality_on_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    judged = queries.document_quality(spark, folder)
    assert judged.count() == judged.where("score between 0 and 1 and predicted = int(score >= 0.5)").count() == 1000
    seen = judged.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    right = seen.groupBy("quality").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int")).alias("share")).collect()
    assert {r["quality"]: r["share"] > 0.9 for r in right} == {0: True, 1: True}


def test_quality_keeps_other_columns_and_judges_odd_texts(spark):
    rows = [(i, ("good words here " if i % 2 else "bad!! bad!! ") * 5, i % 2) for i in range(40)]
    docs = spark.createDataFrame(rows + [(90, None, None), (91, "", None), (None, "bad!!", None)], "doc_id long, text string, `a.b` int")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(None, 1), (3, None)], "doc_id long, quality int")
    judged = quality.judge_quality(docs.withColumn("score", F.lit("old")), quality.fit_from_labels(docs, labels))
    assert judged.columns == ["doc_id", "text", "a.b", "score", "predicted"]
    got = {r["doc_id"]: (r["score"], r["predicted"]) for r in judged.collect()}
    assert all(got[i][1] == i % 2 for i in range(40)) and got[90] == got[91] and got[None][1] == 0


def test_skip_list_finds_every_place():
    widths = np.random.default_rng(1).integers(0, 9, 5000)
    ends = np.concatenate(([0], np.cumsum(widths)))
    cuts = infilling.SkipList(widths)
    assert len(cuts.lanes) > 2 and all(cuts.place(r) == ends[r] for r in range(5001))


def test_infilling_round_trip(spark):
    # Made-up texts: empty, with a mark of its own, with wide characters, and long.
    texts = [None, "", "a", "has <S> inside", "<S", "ñ\U0001F600b" * 70, "x\ny " * 50_000] + [f"text number {i}" for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("form", F.lit("old"))
    for unit in (None, r"\s*\S+"):
        made = infilling.fill_in_middle(docs, unit=unit)
        got = made.withColumn("back", infilling.restored_text(F.col("output"), F.col("form"))).orderBy("doc_id").collect()
        assert [r["back"] for r in got] == [t or "" for t in texts]
        assert {r["form"] for r in got} == {"plain", "psm", "spm"} and [r["form"] for r in got[:4:3]] == ["plain", "plain"]
    assert got[6]["n"] == 100_001  # words, and the space after the last


def test_infilling_cuts_follow_the_key(spark):
    text = "abcdefghij"
    made = infilling.fill_in_middle(spark.createDataFrame([(i, text) for i in range(50)], "doc_id long, text string"))
    for r in made.collect():
        digest = hashlib.sha256(f"1:{r['doc_id']}".encode()).hexdigest()
        h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted((h[0] % 11, h[1] % 11))
        if h[2] % 100 >= 90:
            want = ("plain", text, None, None)
        elif h[3] % 100 < 20:
            want = ("spm", f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}", a, b - a)
        else:
            want = ("psm", f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", a, b - a)
        assert (r["form"], r["output"], r["prefix_chars"], r["middle_chars"]) == want and r["n"] == 10
