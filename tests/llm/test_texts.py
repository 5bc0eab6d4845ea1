"""Row-wise corpus operators against plain Python on small texts.

All addresses, numbers and insults below are made up for the tests.
"""

import hashlib
import math
import re
import time

import numpy as np
import pyarrow as pa
import pytest

from stancekit.llm import addresses, benchmarks, licenses, privacy, toxicity
from stancekit.llm.tokens import LETTERS, SPACED, shingle_sets, word_runs

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD = [None, "", "   \n ", "Ünï çödé Straße\n\nA b", "x" * 5000, "one two\tthree\x0bfour five", "İ ſ K a.b-c"]


@pytest.mark.parametrize(("alphabet", "pattern"), [(SPACED, "[^\x20\x09-\x0D]+"), (LETTERS, "[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")])
def test_words_are_those_of_the_pattern(alphabet, pattern):
    plain = [re.findall(pattern, (t or "").translate(LOWER)) for t in ODD]
    (_, _, words), = word_runs(pa.array(ODD, pa.string()), alphabet)
    assert words.counts().tolist() == list(map(len, plain))
    assert words.strings(np.arange(len(words.hash))) == [w for p in plain for w in p]
    assert len(set(words.hash.tolist())) == len({w for p in plain for w in p})
    sets = [len({tuple(p[i : i + 3]) for i in range(max(1, len(p) - 2))}) if p else 0 for p in plain]
    assert [len(s) for s in shingle_sets(words, 3)] == sets


EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def test_strict_spans_follow_the_plain_patterns():
    rng = np.random.default_rng(1)
    for _ in range(3000):
        text = "".join(rng.choice(list("ab1 2.@-_%9:"), 30))
        spans = privacy.strict_spans(text)
        assert [(s, e) for s, e, k in spans if k == 0] == [m.span() for m in EMAIL.finditer(text)]
        assert [(s, e) for s, e, k in spans if k == 1] == [m.span() for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    assert privacy.written(privacy.strict_spans("card 4111 1111-1111 1111, +1 (555) 010-9999; 4111111111111112")) == "card:5:24,phone:26:43"


def plain_spans(text):
    """Every kind by its pattern alone; listed by start, then by kind."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [(m.start(), 0, m.end()) for m in EMAIL.finditer(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 12 <= len(digits(m)) <= 19 and privacy.luhn(digits(m))]
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
    return ",".join(f"{privacy.KINDS[k]}:{s}:{e}" for s, k, e in sorted(found))


def test_all_kinds_together_are_listed_by_start_then_kind():
    # Made-up numbers and addresses, glued together in every way.
    parts = ["4111111111111111", "@example.com", "10.0.0.1", "+1 (555) 010-9999", " ", "-", ".", "a", "+", "4111 1111 1111 1111"]
    rng = np.random.default_rng(3)
    texts = ["4111111111111111@example.com", "10.0.0.1@example.com"] + ["".join(rng.choice(parts, 6)) for _ in range(2000)]
    assert all(privacy.written(privacy.strict_spans(t)) == plain_spans(t) for t in texts)


def test_many_finds_in_one_text_take_seconds():
    text = " ".join(f"ann{i}@example.org" for i in range(50_000))
    model = privacy.fit_span_model(["mail a1@b.org or 10.1.2.3 "] * 3, rounds=1)
    start = time.time()
    strict, spans = privacy.find_spans(text, model)
    assert len(strict) == 50_000 and spans == strict and time.time() - start < 20


def test_personal_data_counts_digest_and_model_spans(spark):
    rows = [(i, f"call +1 (555) 010-{i:04d} or ann{i}@example.org from 10.0.0.{i} pay 4111111111111111 on day {i}") for i in range(40)]
    rows += [(100, None), (101, ""), (102, "ring (555) 010-1234 now"), (102, "ring (555) 010-1234 now"), (None, "no data")]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, spans string")
    out = privacy.find_personal_data(docs).collect()
    assert len(out) == len(rows)
    by = {r["doc_id"]: r for r in out}
    assert (by[7]["n_email"], by[7]["n_ip"], by[7]["n_card"], by[7]["n_phone"]) == (1, 1, 1, 1)
    assert by[7]["base_sha256"] == hashlib.sha256(by[7]["spans"].encode()).hexdigest()
    assert by[100]["spans"] == by[101]["spans"] == "" and by[102]["spans"] == "phone:5:19" and by[102]["n_phone"] == 0
    assert privacy.find_personal_data(docs.limit(0)).count() == 0


def test_span_model_gradient_matches_differences():
    model = privacy.fit_span_model(["mail a1@b.org or 10.1.2.3 "] * 3, rounds=1)
    text = " a1@b.org 10.1.2.3 "
    borders, segments = model.segments(text, 1, 18)
    gold = [(0, 0)]
    spans, _, loss = model.gradient(len(borders), segments, gold)
    feature, kind, step = segments[0][2][0], 0, 1e-5
    model.weights[kind, feature] += step
    moved = model.gradient(len(borders), segments, gold)[2]
    expected = sum(spans[k, kind] * s[2].count(feature) for k, s in enumerate(segments))
    assert math.isclose((moved - loss) / step, expected, abs_tol=1e-3)


def test_long_and_spaced_numbers_are_found_whole(monkeypatch):
    model = privacy.fit_span_model([f"call +1 (555) 010-{i:04d} or ann{i}@example.org from 10.0.0.{i} on day {i}" for i in range(40)])
    spaced = "ring 555 - 010 - 1234 now - or 7 times"
    assert privacy.stretches(spaced) == [(5, 21), (31, 32)]
    assert privacy.find_spans(spaced, model)[1] == [(5, 21, 3)]
    numbers = [f"555-010-{i:04d}" for i in range(600)]  # 7,799 characters in one stretch
    found = privacy.find_spans(" ".join(numbers), model)[1]
    assert found == [(13 * i, 13 * i + 12, 3) for i in range(600)]
    monkeypatch.setattr(privacy, "BLOCK", 5)
    assert privacy.find_spans(" ".join(numbers), model)[1] == found


def test_address_rules_and_list(spark):
    urls = [None, "no scheme", "HTTP://WWW.Example.ORG/en/12?x#y", "http://example.org/en/2", "https://a.com/de/", "https://b.net?q", "https://a.com",
            "http://m.trap.net/a/?b=2&a=1&utm_x=3#z", "https://trap.net:443/a?a=1&b=2", "https://trap.net/other"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    listed = spark.createDataFrame([("trap.net/a?a=1&b=2",), ("",), (None,)], "address string")
    rules = [("org/", "allow"), ("example.org/en/1", "block"), ("com/de/", "block")]
    out = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in addresses.filter_pages(pages, rules, listed).collect()}
    assert out == {
        0: ("", "", None, "allow"), 1: ("", "", None, "allow"), 2: ("www.example.org", "/en/12", "example.org/en/1", "block"),
        3: ("example.org", "/en/2", "org/", "allow"), 4: ("a.com", "/de/", "com/de/", "block"), 5: ("b.net", "", None, "allow"), 6: ("a.com", "", None, "allow"),
        7: ("m.trap.net", "/a/", None, "block"), 8: ("trap.net:443", "/a", None, "block"), 9: ("trap.net", "/other", None, "allow")}
    assert addresses.filter_pages(pages.limit(0), rules, listed.limit(0)).count() == 0


def test_license_templates_accept_only_whole_mandatory_wording(spark):
    machine = licenses.compile_template("t", "made by {{1-2}} under <<the>> terms")
    share = lambda text: machine.run([licenses.word_hash(w) for w in text.split()])
    assert share("made by ann under terms x")[0] == 5 and share("made by ann lee under the terms")[0] == 7
    assert share("made by under terms")[0] == 0 and 0 < share("made by ann beneath terms")[1] < 1
    texts = [None, "", "CC-BY and cc by; All rights reserved", "Licensed under the Apache License, Version 2.0.", "Licensed under the Apache License, Version 3.0"]
    out = [r.asDict() for r in licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()]
    assert [r["labels"] for r in out] == ["", "", "cc-by,reserved", "apache-2.0", ""]
    assert (out[2]["n_words"], out[2]["n_base"], out[2]["first_word"], out[2]["last_word"]) == (8, 3, 0, 5)
    assert out[0]["first_word"] is None and out[3]["score"] == 1.0 and 0 < out[4]["score"] < 1


def test_license_templates_may_be_long(spark):
    whole = " ".join(f"w{i}" for i in range(300))
    docs = spark.createDataFrame([(0, f"see {whole} end"), (1, whole[:-1])], "doc_id long, text string")
    out = licenses.scan_licenses(docs, templates={"own": f"{whole} <<end>>"}).orderBy("doc_id").collect()
    assert [r["labels"] for r in out] == ["own", ""]


def test_short_license_notices(spark):
    notices = {
        "Released under the MIT License.": "mit", "licensed under the terms of the MIT license": "mit", "Dual licensed under the MIT and GPL licenses.": "mit",
        "SPDX-License-Identifier: MIT": "mit", "Available under the Apache 2.0 license": "apache-2.0", "Licensed under the Apache License v2.0": "apache-2.0",
        "Released under the BSD 3-Clause License": "bsd", "governed by a BSD-style license that can be found": "bsd",
        "licensed under a Creative Commons Attribution 4.0 International License": "cc-by-4.0",
        "under the Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc-4.0",
        "released under the GNU GPLv3": "gpl-3.0", "Distributed under the GPL v3.0": "gpl-3.0", "lost under the mitten": "",
    }
    out = licenses.scan_licenses(spark.createDataFrame([(t,) for t in notices], "text string")).collect()
    assert {r["text"]: r["labels"] for r in out} == notices


@pytest.mark.parametrize("block", [1, 100])
def test_benchmark_hits_match_brute_force(spark, block):
    rng = np.random.default_rng(3)
    word = lambda n: " ".join(rng.choice(list("abcdef"), n))
    items = [(i, word(int(rng.integers(0, 9)))) for i in range(12)] + [(3, None), (5, "a b")]
    docs = [(i, word(int(rng.integers(0, 60)))) for i in range(60)] + [(99, None)]
    found = benchmarks.mark_benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), window=5, block_items=block)
    for r in found.collect():
        words, hit, names = (dict(docs)[r["doc_id"]] or "").split(), set(), set()
        for name, text in items:
            own = (text or "").split()
            for k in range(max(1, len(own) - 4) if own else 0):
                window = own[k : k + 5]
                for i in range(len(words) - len(window) + 1):
                    if words[i : i + len(window)] == window:
                        hit |= set(range(i, i + len(window)))
                        names.add(str(name))
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        assert (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"]) == (len(words), len(hit), len(names), digest)
        assert r["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_severity_on_held_out_texts(spark):
    rng = np.random.default_rng(5)
    plain, bad = [f"w{i}" for i in range(300)], ["blorkhead", "blorkish", "snurfer", "snurf"]

    def text(toxic):
        words = rng.choice(plain, 40).tolist()
        return " ".join(words + rng.choice(bad, rng.integers(1, 6)).tolist() * toxic)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(800)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(9000, None), (9001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows[:500]] + [(None, 1), (7, None)], "doc_id long, toxic int")
    out = {r["doc_id"]: r for r in toxicity.grade_severity(docs, toxicity.fit_from_labels(docs, labels)).collect()}
    held = rows[500:]
    assert np.mean([out[i]["rejected"] == bool(t) for i, _, t in held]) > 0.97
    assert not out[9000]["rejected"] and not out[9001]["rejected"]
    many = [out[i]["severity"] for i, x, t in held if t and x.count("blork") + x.count("snurf") >= 4]
    few = [out[i]["severity"] for i, x, t in held if t and x.count("blork") + x.count("snurf") == 1]
    assert np.mean(many) > np.mean(few)
    empty = toxicity.fit_from_labels(docs, labels.limit(0))
    assert toxicity.grade_severity(docs, empty).where("rejected").count() == 0
