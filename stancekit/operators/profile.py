"""Corpus profiling: word counts, length statistics, histograms and densities.

Statistics run over a *long* table (``column``, ``value``) so that one pass
serves every length column. Quartiles are exact order statistics found
without sorting the corpus in one task: distinct values are counted and dealt
into buckets of about equally many, the bucket holding each wanted position is
found from running bucket offsets (a small table), and only the values of those
buckets are sorted.
"""

from __future__ import annotations

import math

from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stancekit.functions.vectors import array_to_vector

ORDER_BUCKETS = 256


def to_long(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, value) rows, one per input row and listed column."""
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns])))


def word_frequencies(cleaned: DataFrame, col: str = "preprocessed_text") -> DataFrame:
    """Occurrences of each space-separated word (partial counts merge per word)."""
    words = cleaned.select(F.explode(F.filter(F.split(F.col(col), " "), lambda w: w != "")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(freqs: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent words, ties by word; a top-k, then a rank over k rows."""
    top = freqs.orderBy(F.desc("count"), F.asc("word")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word")))
    return top.select(rank.cast("int").alias("rank"), "word", "count")


def order_statistics(long: DataFrame, quantiles: dict[str, float], buckets: int = ORDER_BUCKETS) -> DataFrame:
    """Exact sorted value at 0-based position round_half_even((n - 1) * q) per column.

    ``long`` holds non-null (column, value) rows. Returns one row per column
    with one double column per entry of ``quantiles`` (name -> q).
    """
    values = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("_vc"))
    # Borders come from the values' own order, so an extreme value can't crowd the others into one bucket.
    borders = F.percentile_approx("value", [k / buckets for k in range(1, buckets)], 10 * buckets)
    stats = values.groupBy("column").agg(F.sum("_vc").alias("_n"), borders.alias("_borders"))
    bucket = F.size(F.filter("_borders", lambda b: b < F.col("value")))
    tagged = values.join(F.broadcast(stats), "column").select("column", bucket.alias("_b"), "value", "_vc")
    counts = tagged.groupBy("column", "_b").agg(F.sum("_vc").alias("_c"))
    running = Window.partitionBy("column").orderBy("_b")
    offsets = counts.withColumn("_off", F.sum("_c").over(running) - F.col("_c"))
    targets = stats.select("column", F.inline(F.array(*[
        F.struct(F.lit(name).alias("_q"),
                 F.bround((F.col("_n") - 1) * F.lit(q), 0).cast("long").alias("_pos"))
        for name, q in quantiles.items()])))
    # Both sides are small: one row per wanted position, one per non-empty bucket.
    where = targets.join(offsets, "column").where(
        (F.col("_pos") >= F.col("_off")) & (F.col("_pos") < F.col("_off") + F.col("_c"))
    ).select("column", "_q", "_pos", "_b", "_off")
    wanted = where.select("column", "_b").distinct()
    within = Window.partitionBy("column", "_b").orderBy("value")
    values = tagged.join(F.broadcast(wanted), ["column", "_b"], "left_semi").withColumn("_cum", F.sum("_vc").over(within))
    picked = where.join(values, ["column", "_b"]).where(
        (F.col("_pos") >= F.col("_off") + F.col("_cum") - F.col("_vc"))
        & (F.col("_pos") < F.col("_off") + F.col("_cum")))
    wide = picked.groupBy("column").pivot("_q", list(quantiles)).agg(F.first("value"))
    return wide


def summary_statistics(df: DataFrame, columns: list[str]) -> DataFrame:
    """n, nulls, mean, sample std, min, q25, q50, q75 and max of each column.

    Nulls are counted and left out of every other statistic.
    """
    long_all = to_long(df, columns)
    moments = long_all.groupBy("column").agg(
        F.count("value").alias("n"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quart = order_statistics(long_all.where(F.col("value").isNotNull()),
                             {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    out = moments.join(quart, "column", "left")
    return out.select(
        "column", F.col("n").cast("long"), F.col("nulls").cast("long"), "mean", "std", "min",
        F.col("q25").cast("double"), F.col("q50").cast("double"), F.col("q75").cast("double"), "max")


def length_histogram(df: DataFrame, columns: list[str], bins: int = 30) -> DataFrame:
    """``bins`` equal-width bins from min to max per column; the maximum goes in the last."""
    long = to_long(df, columns).where(F.col("value").isNotNull())
    stats = long.groupBy("column").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("value") - F.col("lo")) / width) + 1, F.lit(bins))).cast("int")
    counts = long.join(F.broadcast(stats), "column").withColumn("bin", b).groupBy("column", "bin").agg(
        F.count(F.lit(1)).alias("count"))
    grid = stats.select("column", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, ["column", "bin"], "left")
    return out.select(
        "column", F.col("bin").cast("int"),
        (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("lo") + F.col("bin") * width).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def length_density(df: DataFrame, columns: list[str], points: int = 200, bins: int = 30) -> DataFrame:
    """Gaussian kernel density per column, scaled to histogram counts.

    Bandwidth h = s * n^(-1/5) (Scott's rule). Each distinct value contributes
    an array of ``points`` kernel values, weighted by its count; arrays are
    summed per column with ``Summarizer``, so no value-by-point pairs are
    materialised as rows. A column with h = 0 gives no rows.
    """
    long = to_long(df, columns).where(F.col("value").isNotNull())
    stats = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"),
        F.min("value").alias("lo"), F.max("value").alias("hi"))
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).where(
        F.col("h") > 0)
    vc = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("c"))
    step = (F.col("hi") - F.col("lo")) / (points - 1)
    grid = F.sequence(F.lit(0), F.lit(points - 1))
    contrib = F.transform(grid, lambda j: F.col("c") * F.exp(
        -F.pow(((F.col("lo") + j * step) - F.col("value")) / F.col("h"), 2) / 2))
    rows = vc.join(F.broadcast(stats), "column").select("column", array_to_vector(contrib).alias("v"))
    sums = rows.groupBy("column").agg(Summarizer.sum(F.col("v")).alias("v"))
    scale = (F.col("hi") - F.col("lo")) / bins / (F.col("h") * math.sqrt(2 * math.pi))
    out = sums.join(stats, "column").select(
        "column", "lo", "hi", step.alias("step"), scale.alias("scale"),
        F.posexplode(vector_to_array(F.col("v"))).alias("j", "k"))
    return out.select(
        "column", (F.col("j") + 1).cast("int").alias("point"),
        (F.col("lo") + F.col("j") * F.col("step")).alias("x"),
        (F.col("k") * F.col("scale")).alias("density"))
