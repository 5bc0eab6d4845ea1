"""Exact-size seeded samples, stratified splits and folds.

``sample``, ``sampleBy`` and ``randomSplit`` only approximate sizes, so every
sample here ranks rows in *hash order*: by ``md5(seed ':' key)``, then key. The
rank within a class is computed without sending a class through one task:
rows are bucketed by the first four hex digits of their digest, bucket sizes
are counted per (class, bucket), running offsets over that small table are
joined back, and ``row_number`` runs within each (class, bucket). The
result equals a plain per-class window rank and is independent of
partitioning. Class sizes and the bucket where each class's sample ends (one
row per class) are the only values that reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

HASH_BUCKET_DIGITS = 4  # 65,536 buckets per class: ~1.5M rows per bucket at 10^11 rows
MAX_CLASSES = 100_000


def hash_order(key: str, seed) -> Column:
    return F.md5(F.concat(F.lit(str(seed)), F.lit(":"), F.col(key).cast("string")))


def hash_rank(df: DataFrame, key: str, seed, by: str | None = None, out: str = "_rank") -> DataFrame:
    """Add the 1-based rank of each row in hash order, within ``by`` if given."""
    group = [by] if by else []
    h = hash_order(key, seed)
    df = df.withColumn("_h", h).withColumn(
        "_b", F.conv(F.substring("_h", 1, HASH_BUCKET_DIGITS), 16, 10).cast("int"))
    counts = df.groupBy(*group, "_b").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*group).orderBy("_b")
    offsets = counts.select(*group, "_b", (F.sum("_n").over(running) - F.col("_n")).alias("_off"))
    # The offsets hold one row per (class, bucket). The window below needs the
    # rows hash-partitioned on (class, bucket) anyway, so the join shares that
    # exchange; adaptive execution broadcasts the offsets when their measured
    # size is small, which it is for a handful of classes.
    # Null-safe on the class so that rows with a null class form their own stratum.
    o = offsets.select(*[F.col(g).alias(f"_o_{g}") for g in group], F.col("_b").alias("_o_b"), "_off")
    cond = [F.col("_b") == F.col("_o_b")] + [F.col(g).eqNullSafe(F.col(f"_o_{g}")) for g in group]
    ranked = df.join(o, cond).drop("_o_b", *[f"_o_{g}" for g in group])
    within = Window.partitionBy(*group, "_b").orderBy("_h", key)
    return ranked.withColumn(out, F.col("_off") + F.row_number().over(within)).drop("_h", "_b", "_off")


def first_in_hash_order(df: DataFrame, key: str, seed, limits, by: str | None = None) -> DataFrame:
    """The rows whose rank in hash order is at most ``limits``: a number, or one for each class of ``by``.

    Bucket sizes tell which buckets are wholly in or out, so all but one bucket
    per class pass a filter; only the rows of that one are exchanged and ranked.
    """
    group = [by] if by else []
    limit = class_value(limits, by) if by else F.lit(limits)
    df = df.withColumn("_h", hash_order(key, seed)).withColumn(
        "_b", F.conv(F.substring("_h", 1, HASH_BUCKET_DIGITS), 16, 10).cast("int"))
    counts = df.groupBy(*group, "_b").agg(F.count(F.lit(1)).alias("_n"))
    ends = counts.withColumn("_end", F.sum("_n").over(Window.partitionBy(*group).orderBy("_b")))
    last = F.min(F.struct("_b", (limit - F.col("_end") + F.col("_n")).alias("take")))
    rows = ends.where(F.col("_end") > limit).groupBy(*group).agg(last.alias("last")).collect()
    cuts = {r[by] if by else 0: r["last"] for r in rows if r["last"]}
    if not cuts:
        return df.drop("_h", "_b")

    def of_class(values: dict) -> Column:
        return class_value(values, by) if by else F.lit(values[0])

    cut = of_class({c: r["_b"] for c, r in cuts.items()})
    within = Window.partitionBy(*group, "_b").orderBy("_h", key)
    edge = df.where(F.col("_b") == cut).withColumn("_rank", F.row_number().over(within))
    edge = edge.where(F.col("_rank") <= of_class({c: r["take"] for c, r in cuts.items()})).drop("_rank")
    return df.where(cut.isNull() | (F.col("_b") < cut)).unionByName(edge).drop("_h", "_b")


def class_counts(df: DataFrame, by: str) -> dict:
    """Rows per class, collected to the driver (one row per class)."""
    rows = df.groupBy(by).count().limit(MAX_CLASSES + 1).collect()
    if len(rows) > MAX_CLASSES:
        raise ValueError(f"more than {MAX_CLASSES} classes in {by!r}")
    return {r[by]: r["count"] for r in rows}


def class_value(values: dict, col: str) -> Column:
    """The value for each row's class; rows with a null class take the value stored under None."""
    known = {k: v for k, v in values.items() if k is not None}
    pairs = [x for k, v in known.items() for x in (F.lit(k), F.lit(v))]
    out = F.try_element_at(F.create_map(*pairs), F.col(col)) if pairs else F.lit(None)
    if None in values:
        out = F.when(F.col(col).isNull(), F.lit(values[None])).otherwise(out)
    return out


def _class_order(c) -> tuple:
    """Sort key for class values: lower class first, a null class last."""
    return (c is None, 0 if c is None else c)


def round_half_even(x: float) -> int:
    return int(round(x))


def largest_remainder(counts: dict, total: int) -> dict:
    """Share ``total`` among classes in proportion to size, by largest remainder.

    Each class gets the floor of its exact share; the leftover units go to the
    largest fractional parts, ties to the lower class. Integer arithmetic only.
    """
    n = sum(counts.values())
    if n == 0:
        return {}
    base = {c: (total * k) // n for c, k in counts.items()}
    rem = {c: (total * k) % n for c, k in counts.items()}
    left = total - sum(base.values())
    order = sorted(counts, key=lambda c: (-rem[c], _class_order(c)))
    for c in order[:left]:
        base[c] += 1
    return base


def class_quotas(counts: dict, cap: int) -> dict:
    """max(1, floor(n_c / N * cap)) in doubles; the largest quota absorbs the rest."""
    n = sum(counts.values())
    quotas = {c: max(1, math.floor(k / n * cap)) for c, k in counts.items()}
    if quotas:
        top = sorted(quotas, key=lambda c: (-quotas[c], _class_order(c)))[0]
        quotas[top] += cap - sum(quotas.values())
    return quotas


def sample_n(df: DataFrame, n: int, seed=42, key: str = "doc_id") -> DataFrame:
    """Exactly min(n, N) rows, the same ones for a seed under any partitioning."""
    return first_in_hash_order(df, key, seed, n)


def sample_fraction(df: DataFrame, frac: float = 0.1, seed=42, key: str = "doc_id") -> DataFrame:
    """Exactly round(frac * N) rows, halves to even."""
    return sample_n(df, round_half_even(frac * df.count()), seed, key)


def stratified_split(df: DataFrame, by: str, test_size: float = 0.2, seed=42,
                     key: str = "doc_id") -> DataFrame:
    """Add ``split`` ('train' or 'test'); ceil(test_size * N) test rows by largest remainder."""
    counts = class_counts(df, by)
    quotas = largest_remainder(counts, math.ceil(test_size * sum(counts.values())))
    ranked = hash_rank(df, key, seed, by)
    split = F.when(F.col("_rank") <= class_value(quotas, by), "test").otherwise("train")
    return ranked.withColumn("split", split).drop("_rank")


def stratified_subsample(df: DataFrame, by: str, frac: float = 0.02, seed=42,
                         key: str = "doc_id") -> DataFrame:
    """Keep floor(frac * N) rows with class shares kept by largest remainder."""
    counts = class_counts(df, by)
    quotas = largest_remainder(counts, math.floor(frac * sum(counts.values())))
    return first_in_hash_order(df, key, seed, quotas, by)


def train_val_test_split(df: DataFrame, by: str, test_size: float = 0.2, val_size: float = 0.1,
                         seed=42, key: str = "doc_id") -> DataFrame:
    """Add ``split``: per class round(0.2 n) test, then round(0.1/0.8 of the rest) validation."""
    counts = class_counts(df, by)
    ratio = val_size / (1.0 - test_size)
    test = {c: round_half_even(test_size * k) for c, k in counts.items()}
    val = {c: round_half_even(ratio * (k - test[c])) for c, k in counts.items()}
    ranked = hash_rank(df, key, seed, by)
    t = class_value(test, by)
    v = class_value(val, by)
    split = (F.when(F.col("_rank") <= t, "test")
             .when(F.col("_rank") <= t + v, "validation").otherwise("train"))
    return ranked.withColumn("split", split).drop("_rank")


def quota_sample(df: DataFrame, by: str, cap: int = 75_000, seed=42, key: str = "doc_id") -> DataFrame:
    """All rows when N <= cap; else min(quota, n_c) rows of each class."""
    counts = class_counts(df, by)
    if sum(counts.values()) <= cap:
        return df
    return first_in_hash_order(df, key, seed, class_quotas(counts, cap), by)


def stratified_folds(df: DataFrame, by: str, k: int = 3, seed=42, key: str = "doc_id") -> DataFrame:
    """Add ``fold`` 0..k-1; per class, sizes differ by at most one, lower folds larger."""
    ranked = hash_rank(df, key, seed, by)
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_rank")


def class_weights(df: DataFrame, by: str) -> DataFrame:
    """Balanced weight N / (K * n_c) per class present; columns ``by``, rows, weight."""
    counts = df.groupBy(by).agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    return counts.select(
        by, "rows",
        (F.sum("rows").over(everything) / (F.count(F.lit(1)).over(everything) * F.col("rows"))).alias("weight"))


def quota_table(spark: SparkSession, counts: dict, quotas: dict, by: str) -> DataFrame:
    rows = [(c, int(counts[c]), int(quotas[c])) for c in sorted(counts, key=_class_order)]
    return spark.createDataFrame(rows, f"{by} bigint, rows bigint, quota bigint")


def training_batches(encoded: DataFrame, batch_size: int = 32, epochs: int = 1, seed=42,
                     key: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """Seeded batches per epoch, each right-padded with 0 to its longest sequence."""
    out = None
    for epoch in range(epochs):
        ranked = hash_rank(encoded.select(key, ids_col), key, f"{seed}-{epoch}")
        b = ranked.withColumn("epoch", F.lit(epoch)).withColumn(
            "batch_id", ((F.col("_rank") - 1) / batch_size).cast("long"))
        out = b if out is None else out.unionByName(b)
    longest = F.max(F.size(ids_col)).over(Window.partitionBy("epoch", "batch_id"))
    pad = F.array_repeat(F.lit(0), (longest - F.size(ids_col)).cast("int"))
    return out.select(
        F.col("epoch").cast("int"), "batch_id", key, F.size(ids_col).cast("int").alias("length"),
        F.concat(F.col(ids_col), pad).alias("padded"))
