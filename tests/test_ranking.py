"""Top lists and ranks against plain sorting."""

from __future__ import annotations

import random

from stancekit.operators import ranking as R


def test_most_frequent_equals_sorting(spark):
    rnd = random.Random(1)
    rows = [(f"w{i:03d}", rnd.choice([1, 1, 1, 2, 2, 5, 9])) for i in range(200)]
    df = spark.createDataFrame(rows, "term string, count long").repartition(7)
    for k in (0, 1, 17, 60, 199, 200, 500):
        got = sorted((r["term"], r["count"]) for r in R.most_frequent(df, k).collect())
        assert got == sorted(sorted(rows, key=lambda r: (-r[1], r[0]))[:k])


def test_rank_counts_lower_values(spark):
    rnd = random.Random(2)
    rows = [(i, rnd.choice([0.5, rnd.random()])) for i in range(300)]
    ranked = R.with_rank(spark.createDataFrame(rows, "id int, p double"), "p", buckets=10).collect()
    assert len(ranked) == 300
    assert all(r["rank"] == 1 + sum(p < r["p"] for _, p in rows) for r in ranked)
    assert R.with_rank(spark.createDataFrame([], "id int, p double"), "p").count() == 0
