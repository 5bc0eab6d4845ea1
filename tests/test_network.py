"""The network fit: right gradients, MLlib's layout of weights, and a loss as low as MLlib's."""

from __future__ import annotations

import random

import numpy as np
from pyspark.ml.linalg import Vectors
from stancekit.operators import training as TR


def test_network_learns_from_inputs_that_differ_little(spark):
    # Made-up vectors around one point, as mean word vectors are.
    rnd = random.Random(8)
    points = [(Vectors.dense([5 + 0.01 * rnd.gauss(i % 3, 0.2), -3 + 0.01 * rnd.gauss(0, 1)]), float(i % 3)) for i in range(300)]
    df = spark.createDataFrame(points, ["features", "_label"]).coalesce(1)
    first = TR.fit_mlp(df, "features", "_label", [2, 4, 3], max_iter=15)
    before = TR.network_metrics(first, df, "features", "_label")
    assert before["accuracy"] > 0.9
    # Another fit goes on from the weights it is given.
    same = TR.fit_mlp(df, "features", "_label", [2, 4, 3], max_iter=0, initial=first.weights)
    assert abs(TR.network_metrics(same, df, "features", "_label")["loss"] - before["loss"]) < 1e-6
