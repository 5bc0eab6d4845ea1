"""The logistic fit: few passes, the same optimum as MLlib's, all kinds of vectors."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors

from stancekit.operators import training as TR


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up vectors: a few terms are common, most are rare, as in texts."""
    rnd = random.Random(4)
    out = []
    for i in range(1200):
        y = i % 3
        terms = {min(int(rnd.paretovariate(0.4)), 900) - 1 for _ in range(12)} | {900 + y if rnd.random() < 0.7 else 903}
        out.append((Vectors.sparse(904, sorted(terms), [len(terms) ** -0.5] * len(terms)), float(y), 1.0 + y))
    out.append((Vectors.sparse(904, [], []), 1.0, 2.0))  # a text without known terms
    return spark.createDataFrame(out, ["features", "_label", "_w"]).repartition(3).cache()


@pytest.mark.parametrize("c", [0.01, 1.0])
def test_a_fit_takes_few_passes(spark, rows, c):
    group = f"few-passes-{c}"
    spark.sparkContext.setJobGroup(group, "one logistic fit")
    model = TR.fit_logistic(rows, "features", "_label", "_w", c=c)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)) < 80
    total = rows.agg({"_w": "sum"}).first()[0]
    slow = LogisticRegression(family="multinomial", labelCol="_label", weightCol="_w", regParam=1 / (c * total),
                              standardization=False, maxIter=2000, tol=1e-12).fit(rows)
    best = TR.objective(rows, slow, "_label", "_w", c)
    assert TR.objective(rows, model, "_label", "_w", c) <= best * (1 + 1e-8)


def test_dense_and_sparse_vectors_give_the_same_model(spark):
    rnd = random.Random(9)
    points = [([rnd.gauss(i % 2, 1.0), 0.0, rnd.gauss(0.0, 5.0)], float(i % 2)) for i in range(200)]
    sparse = [Vectors.sparse(3, [0, 2], [x[0], x[2]]) for x, _ in points]
    dense = [Vectors.dense(x) for x, _ in points]
    mixed = [pair[i % 2] for i, pair in enumerate(zip(sparse, dense))]
    found = []
    for kind in (sparse, dense, mixed):
        df = spark.createDataFrame([(v, y) for v, (_, y) in zip(kind, points)], ["features", "_label"])
        found.append(TR.fit_logistic(df, "features", "_label").coefficientMatrix.toArray())
    assert abs(found[0]).max() > 0.1
    assert abs(found[0] - found[1]).max() < 1e-9 and abs(found[0] - found[2]).max() < 1e-9


def test_one_class_is_certain(spark):
    df = spark.createDataFrame([(Vectors.dense([float(i)]), 1.0) for i in range(5)], ["features", "_label"])
    scored = TR.fit_logistic(df, "features", "_label").transform(df)
    assert {tuple(r[0]) for r in scored.select(vector_to_array("probability")).collect()} == {(0.0, 1.0)}
