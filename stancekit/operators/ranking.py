"""Exact top lists and ranks of large tables without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stancekit.session import materialize


def most_frequent(counts: DataFrame, k: int, by: str = "count", tie: str = "term") -> DataFrame:
    """The ``k`` rows with the highest ``by``, equal ones by ``tie`` ascending.

    ``orderBy().limit(k)`` sends k rows of every partition to one task. Here
    the number of rows per value of ``by`` tells at which value the k-th row
    lies: a filter keeps what is above, and only rows at that value are
    ranked. ``counts`` is read three times, so pass a stored table.
    """
    if k <= 0:
        return counts.limit(0)
    sizes = counts.groupBy(by).agg(F.count(F.lit(1)).alias("_n"))
    # One row per distinct value: few, since frequent values are rare.
    before = F.sum("_n").over(Window.orderBy(F.desc(by)).rowsBetween(Window.unboundedPreceding, -1))
    ends = sizes.select(by, "_n", F.coalesce(before, F.lit(0)).alias("_before"))
    cut = ends.where((F.col("_before") < k) & (F.col("_before") + F.col("_n") >= k)).first()
    if cut is None:
        return counts
    above, at = counts.where(F.col(by) > cut[by]), counts.where(F.col(by) == cut[by])
    if cut["_before"] + cut["_n"] == k:
        return above.unionByName(at)
    return above.unionByName(at.orderBy(tie).limit(k - cut["_before"]))


def with_rank(df: DataFrame, by: str, out: str = "rank", buckets: int = 1000) -> DataFrame:
    """Add 1 + the number of rows with a lower ``by`` (a double without nulls).

    Distinct values are counted first and dealt into ranges between
    approximate quantiles, so no task sorts more than a range, and a value
    that many rows have counts once.
    """
    spark = df.sparkSession
    values = materialize(df.groupBy(F.col(by).alias("_value")).agg(F.count(F.lit(1)).alias("_n")), spark, "values")
    edges = values.approxQuantile("_value", [i / buckets for i in range(1, buckets)], 1 / (4 * buckets))
    edges = F.array(*[F.lit(e) for e in sorted(set(edges))]).cast("array<double>")
    values = values.withColumn("_range", F.size(F.filter(edges, lambda e: e < F.col("_value"))))
    sizes = values.groupBy("_range").agg(F.sum("_n").alias("_all"))
    # At most one row per range.
    offsets = sizes.select("_range", (F.sum("_all").over(Window.orderBy("_range")) - F.col("_all")).alias("_before"))
    within = F.sum("_n").over(Window.partitionBy("_range").orderBy("_value")) - F.col("_n")
    ranks = values.join(F.broadcast(offsets), "_range").select("_value", (F.col("_before") + within + 1).alias(out))
    return df.join(ranks, F.col(by) == F.col("_value")).drop("_value")
