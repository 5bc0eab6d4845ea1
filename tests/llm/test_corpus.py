"""Corpus-wide operators against brute force on small tables built here."""

import math
import zlib

import numpy as np
import pyarrow as pa

import corpus_pipeline
from stancekit.llm import copies, likelihood, lines, mixing, vectors
from stancekit.llm.graph import components
from stancekit.llm.tokens import text_bytes


class Sets:
    """Plain union-find."""

    def __init__(self, n):
        self.up = list(range(n))

    def find(self, x):
        while self.up[x] != x:
            x = self.up[x]
        return x

    def join(self, x, y):
        self.up[self.find(x)] = self.find(y)


def test_components_of_chains_stars_and_cycles(spark):
    rng = np.random.default_rng(2)
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(60, 100)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    edges += [tuple(map(int, e)) for e in rng.integers(400, 480, (50, 2))]
    plain = Sets(500)
    for a, b in edges:
        plain.join(a, b)
    low = {}
    for i in range(500):
        low.setdefault(plain.find(i), i)
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {x: low[plain.find(x)] for a, b in edges if a != b for x in (a, b)}


def jaccard_components(sets, keys, percent):
    plain = Sets(len(sets))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                plain.join(i, j)
    low = {}
    for i, k in enumerate(keys):
        low[plain.find(i)] = min(k, low.get(plain.find(i), k))
    return [low[plain.find(i)] for i in range(len(sets))]


def test_near_copies_match_brute_force(spark):
    rng = np.random.default_rng(4)
    words = np.array([f"w{i}" for i in range(400)])
    texts = []
    for _ in range(6):
        base = rng.choice(words, 90)
        for _ in range(12):
            copy = base.copy()
            copy[rng.integers(0, 90, rng.integers(0, 4))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += ["", "  ", None, "one two", "ONE  two", "one", "x y z", "x y z"]
    keys = rng.permutation(len(texts)).tolist()
    keys[3] = keys[4]  # a repeated key with another text
    docs = spark.createDataFrame([(k, t, 0) for k, t in zip(keys, texts)], "doc_id long, text string, component_id int")
    split = [(t or "").lower().split() for t in texts]
    sets = [{tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set() for w in split]
    want = sorted(zip(keys, map(len, sets), jaccard_components(sets, keys, 90)))
    assert sorted(map(tuple, copies.group_near_copies(docs).collect())) == want
    kept = copies.one_of_each(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(jaccard_components(sets, range(len(sets)), 90)))
    assert copies.group_near_copies(docs.limit(0)).count() == 0


def test_repeated_lines_stay_once(spark):
    a = "The quick brown fox jumps over the lazy dog near the old river bank today"
    near = a.replace("today", "todag")
    other = "Completely different words make up this second line of the document here"
    texts = [f"{other}\nshort line", f"{a}\nend", f"intro of the third text goes right here\n{near}\n", a, None, "", "short line"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r["doc_id"]: (r["text"], r["dropped_lines"]) for r in lines.drop_repeated_lines(docs).collect()}
    assert out == {0: (texts[0], 0), 1: (texts[1], 0), 2: ("intro of the third text goes right here\n", 1), 3: ("", 1), 4: (None, 0), 5: ("", 0), 6: ("", 1)}


def test_short_lines_repeat_exactly(spark):
    texts = ["Home\n\nAll rights reserved.\nä", "  \nHome\nHomes\n\nown words", "All rights reserved.", "x", "ä\ny\nx\n", "Home"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r["doc_id"]: (r["text"], r["dropped_lines"]) for r in lines.drop_repeated_lines(docs).collect()}
    assert out == {0: (texts[0], 0), 1: ("  \nHomes\n\nown words", 1), 2: ("", 1), 3: ("x", 0), 4: ("y\n", 2), 5: ("", 1)}


def byte_runs(line, size=8):
    raw = line.lower().encode()
    return {raw[i : i + size] for i in range(max(1, len(raw) - size + 1)) if raw[i] & 0xC0 != 0x80}


def edited_lines(seed, families, members):
    """Families of made-up lines, each member with a few words of its own."""
    rng = np.random.default_rng(seed)
    words = np.array(["".join(rng.choice(list("abcdefgh"), rng.integers(2, 9))) for _ in range(500)])
    out = []
    for _ in range(families):
        base = rng.choice(words, rng.integers(12, 70))
        for _ in range(members):
            line = base.copy()
            line[rng.random(len(base)) < rng.random() * 0.12] = rng.choice(words)
            out.append(" ".join(line))
    return out


def test_repeated_lines_match_brute_force(spark):
    texts = edited_lines(7, families=12, members=40)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    gone = {r["doc_id"] for r in lines.drop_repeated_lines(docs).where("dropped_lines > 0").collect()}
    want = {i for i, first in enumerate(jaccard_components([byte_runs(t) for t in texts], range(len(texts)), 80)) if i != first}
    assert gone <= want and len(gone) >= 0.98 * len(want) and len(want) < len(texts) - 12


def test_shared_buckets_of_lines_are_found_without_a_sort(spark, monkeypatch):
    plans, store = {}, lines.materialize

    def recorded(df, session, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return store(df, session, name)

    monkeypatch.setattr(lines, "materialize", recorded)
    docs = spark.createDataFrame([(1, "one line of words\nanother"), (2, "one line of words!")], "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in lines.drop_repeated_lines(docs).collect()} == {1: "one line of words\nanother", 2: ""}
    assert "ShuffledHashJoin" in plans["line-buckets"] and "SortMergeJoin" not in plans["line-buckets"]


def test_sketches_never_differ_in_more_places_than_the_sets():
    texts = edited_lines(8, families=3, members=25) + ["x", "ä" * 30, "a" * 40]
    sets = [byte_runs(t) for t in texts]
    size, sketch = lines.Lines(*text_bytes(pa.array(texts))).sketches()
    assert size.tolist() == list(map(len, sets))
    for i, one in enumerate(sets):
        assert (lines.Lines(*text_bytes(pa.array(texts[i : i + 1]))).sketches()[1][0] == sketch[i]).all()
        assert all(np.bitwise_count(sketch[i] ^ sketch[j]).sum() <= len(one ^ sets[j]) for j in range(i))


def test_pipeline_drops_near_copies_by_five_words(spark):
    words = [f"w{i}" for i in range(50)]
    copy = words[:25] + ["other"] + words[26:]  # 41 of 51 five-word shingles in common, 45 of 51 of three words
    far = words[:12] + ["one"] + words[13:37] + ["two"] + words[38:]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate((words, copy, far))], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == [0, 2]


def test_close_vectors_match_brute_force(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(20, 8))
    x = np.concatenate([base + rng.normal(size=base.shape) * s for s in (0, 0, 0.1, 0.3, 0.5)]).astype(np.float32)
    rows = [(int(k), v.tolist(), int(k) % 2) for k, v in zip(rng.permutation(100), x)]
    odd = [(200, None, 0), (201, [0.0] * 8, 0), (202, [float("nan")] + [1.0] * 7, 0), (203, rows[0][1], None), (204, [None] + [1.0] * 7, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    plain, links = Sets(100), [0] * 100
    for i, (_, a, la) in enumerate(rows):
        for j, (_, b, lb) in enumerate(rows):
            a64, b64 = np.array(a), np.array(b)
            if i != j and la == lb and a64 @ b64 / math.sqrt(a64 @ a64) / math.sqrt(b64 @ b64) >= 0.93:
                plain.join(i, j)
                links[i] += 1
    low = {}
    for i, r in enumerate(rows):
        low[plain.find(i)] = min(r[0], low.get(plain.find(i), r[0]))
    want = [(r[0], links[i], low[plain.find(i)], r[0] == low[plain.find(i)]) for i, r in enumerate(rows)] + [(r[0], 0, r[0], True) for r in odd]
    assert sum(links) > 50
    assert sorted(map(tuple, vectors.link_vectors(table).collect())) == sorted(want)


def test_cover_tree_walk_finds_every_pair():
    rng = np.random.default_rng(8)
    x = np.repeat(rng.normal(size=(60, 5)), 3, 0) + rng.normal(size=(180, 5)) * 0.2
    y = x[::2] + 0.05
    cosine = x @ y.T / np.sqrt((x * x).sum(1))[:, None] / np.sqrt((y * y).sum(1))
    got = vectors.close_pairs(x, y, 0.97)
    assert set(zip(*map(np.ndarray.tolist, got))) == set(zip(*map(np.ndarray.tolist, np.nonzero(cosine >= 0.97))))


def test_mix_meets_targets(spark):
    rng = np.random.default_rng(9)
    rows = [(i, ["a", "b", "c", None][min(3, int(rng.integers(0, 9)) // 2)], " ".join(["w"] * int(rng.integers(0, 60)))) for i in range(600)]
    docs = spark.createDataFrame(rows + [(900, "a", None), (901, "b", " ")], "doc_id long, source string, text string")
    out = mixing.mix_sources(docs).collect()
    assert len(out) == 602 and all(r["taken"] <= 2 * r["size"] for r in out)
    own = {s: sum(r["size"] for r in out if r["source"] == s) for s in ("a", "b", "c", None)}
    weight, target, open_sources, budget = dict(zip(own, (3, 1, 2, 3))), {}, set(own), 1.5 * sum(own.values())
    while open_sources:
        share = {s: budget * weight[s] / sum(weight[t] for t in open_sources) for s in open_sources}
        full = {s for s in open_sources if share[s] > 2 * own[s]}
        target |= {s: 2 * own[s] for s in full} if full else share
        budget -= sum(2 * own[s] for s in full)
        open_sources = open_sources - full if full else set()
    for s in own:
        mine = [r for r in out if r["source"] == s]
        assert math.isclose(mine[0]["target"], target[s], rel_tol=1e-9) and mine[0]["source_size"] == own[s]
        assert abs(sum(r["taken"] for r in mine) - target[s]) <= 2
    again = {r["doc_id"]: r["copies"] for r in mixing.mix_sources(docs.repartition(5)).collect()}
    assert again == {r["doc_id"]: r["copies"] for r in out}


def test_lattice_sums_all_segmentations():
    pieces = {"▁a": -1.0, "▁": -1.5, "a": -0.7, "b": -0.9, "ab": -1.2, "▁ab": -2.0, "ba": -1.1}
    lattice = likelihood.Lattice(pieces, [-4.0] * 256)

    def total(text):
        if not text:
            return 1.0
        ways = sum(10 ** s * total(text[len(p) :]) for p, s in pieces.items() if text.startswith(p))
        return ways + 10 ** (-4.0 * len(text[0].encode())) * total(text[1:])

    for word in ("a", "abab", "baab", "é", "xab"):
        assert math.isclose(lattice.log10(word), math.log10(total("▁" + word)), rel_tol=1e-12)


def test_word_scores_match_counts(spark):
    texts = [(i, f"the cat {'sat' if i % 2 else 'ran'} Over number{i % 17}") for i in range(80)] + [(500, None), (501, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    held = lambda i: zlib.crc32(str(i).encode()) % 7 == 2
    tokens = lambda t: (t or "").lower().split() + [None]
    counts = {}
    for i, t in texts:
        for w in tokens(t) if not held(i) else ():
            counts[w] = counts.get(w, 0) + 1
    total, different = sum(counts.values()), len(counts)
    for frequent in (3, 1000):
        for r in likelihood.score_likelihood(docs, likelihood.default_vocabulary(), frequent=frequent).collect():
            own = tokens(dict(texts)[r["doc_id"]])
            assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (held(r["doc_id"]), len(own), total)
            assert r["n_known"] == sum(w in counts for w in own) and r["score"] < 0
            want = sum(math.log10((counts.get(w, 0) + 1) / (total + different + 1)) for w in own)
            assert math.isclose(r["base_score"], want, rel_tol=1e-9)


def stage_input(spark, texts):
    rows = [(i, t, "en", "a" if i % 2 else None, len(t) if t is not None else None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def test_pipeline_keeps_one_whole_text_of_each_copy_and_no_emptied_one(spark, tmp_path):
    rng = np.random.default_rng(6)
    texts = ["\n".join(" ".join(f"w{n}" for n in rng.integers(0, 5000, 12)) for _ in range(4)) for _ in range(30)]
    docs = stage_input(spark, texts + texts[:10] + [None, ""])
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    kept = corpus_pipeline.drop_near_copies(spark, kept, "")
    assert kept.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == {**dict(enumerate(texts)), 40: None, 41: ""}


def test_pipeline_drops_toxic_documents_and_benchmark_passages(spark, tmp_path):
    rng = np.random.default_rng(7)
    words = [f"w{i}" for i in range(300)]
    toxic = [i % 4 == 0 for i in range(240)]
    # "blork" is a made-up word of abuse.
    texts = [" ".join(rng.choice(words, 40).tolist() + ["blork"] * 3 * t) for t in toxic]
    spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("b", texts[1])], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = stage_input(spark, texts + [None])
    clean = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns
    # Texts travel to the tasks once, not also inside a copy of their row.
    assert "struct(" not in clean._jdf.queryExecution().optimizedPlan().toString()
    assert {r["doc_id"] for r in clean.collect()} == {i for i, t in enumerate(toxic) if not t} | {240}
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert {r["doc_id"] for r in left.collect()} == set(range(241)) - {1}
