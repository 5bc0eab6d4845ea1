"""Mix sources to target weights by entropy balancing.

Each document gets a rate between 0 and 2 copies. Among all rates that meet
the sources' word targets, the chosen ones stay closest to one copy each in
relative entropy; they have the form 2 / (1 + exp(-tilt * size)), with one
tilt per source that Newton steps find on the convex dual. The rates are then
rounded into whole copies. All of it is DataFrame expressions; what one task
holds together is the table of a source's distinct document sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stancekit.session import materialize

#: Source weights, repeating over the sources in name order.
WEIGHTS = (3, 1, 2)
#: Words to take, as a share of all words, and at most so many times a source's own.
BUDGET, MOST = 1.5, 2.0
#: Newton steps in one plan, and the relative gap to a target that ends them.
STEPS, GAP = 8, 1e-9
#: Stands for a tilt without end.
ENDLESS = 1e9
#: Documents of one source and size that are ranked together.
RANKED = 500


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, budget: float = BUDGET, most: float = MOST) -> DataFrame:
    """Target words of each source, from rows (source, words).

    Sources share the budget by weight. None gets more than ``most`` times its
    own words; what is over is shared again by weight among the others. With
    sources in order of words per weight, the ones at their limit come first,
    so running sums find the level at once.
    """
    own = sizes.groupBy("source").agg(F.sum("words").cast("double").alias("words"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighed = own.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
    weighed = weighed.withColumn("limit", F.col("words") * most)
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("words").over(everything) * budget - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    levelled = weighed.withColumn("level", level).withColumn("open", F.col("limit") > F.col("weight") * F.col("level"))
    water = F.max(F.when(F.col("open"), F.col("level"))).over(everything)
    target = F.when(F.col("open"), F.col("weight") * water).otherwise(F.col("limit"))
    return levelled.select("source", F.col("words").cast("long").alias("source_size"), F.least(target, F.col("limit")).alias("target"))


def _rate(tilt: Column, size: Column) -> Column:
    """Copies of a document of so many words; the tilt is per thousand words."""
    return F.lit(2.0) / (F.lit(1.0) + F.exp(-tilt * size / 1000.0))


def solve_tilts(classes: DataFrame, targets: DataFrame, name: str = "tilts") -> DataFrame:
    """Rows (source, tilt): Newton steps on the dual, all sources at once.

    ``classes`` has rows (source, size, n). The words taken rise with the
    tilt, so each step keeps a bracket and halves it where Newton would leave
    it. A source at its limit of two copies needs no steps: its tilt has no end.
    """
    spark = classes.sparkSession
    scale = targets.select("source", "target", "source_size", (F.col("target") / F.greatest("source_size", F.lit(1))).alias("share"))
    full = F.col("share") >= 2 - GAP
    without_end = scale.where(full).select("source", F.lit(ENDLESS).alias("tilt"))
    state = scale.where(~full).withColumns({"tilt": F.lit(0.0), "low": F.lit(-16384.0), "high": F.lit(16384.0), "gap": F.lit(1.0)})
    for _ in range(12):
        for _ in range(STEPS):
            joined = classes.join(state, classes["source"].eqNullSafe(state["source"]), "inner").drop(classes["source"])
            rate = _rate(F.col("tilt"), F.col("size"))
            sums = joined.groupBy("source").agg(
                F.sum(F.col("n") * F.col("size") * rate).alias("taken"),
                F.sum(F.col("n") * F.col("size") * F.col("size") / 1000.0 * rate * (1 - rate / 2)).alias("slope"),
                *[F.first(c).alias(c) for c in ("target", "source_size", "share", "tilt", "low", "high")],
            )
            over = F.col("taken") > F.col("target")
            low, high = F.when(over, F.col("low")).otherwise(F.col("tilt")), F.when(over, F.col("tilt")).otherwise(F.col("high"))
            newton = F.col("tilt") + F.try_divide(F.col("target") - F.col("taken"), F.col("slope"))
            state = sums.withColumns({"_low": low, "_high": high}).select(
                "source", "target", "source_size", "share",
                F.when((newton > F.col("_low")) & (newton < F.col("_high")), newton).otherwise((F.col("_low") + F.col("_high")) / 2).alias("tilt"),
                F.col("_low").alias("low"), F.col("_high").alias("high"),
                (F.abs(F.col("taken") - F.col("target")) / F.greatest("target", F.lit(1.0))).alias("gap"),
            )
        state = materialize(state, spark, name)
        if not state.where((F.col("gap") > GAP) & (F.col("high") - F.col("low") > 1e-12)).take(1):
            break
    return state.select("source", F.round("tilt", 12).alias("tilt")).unionByName(without_end)


def whole_copies(classes: DataFrame) -> DataFrame:
    """Round the copies of each (source, size) class, largest sizes first.

    What rounding leaves over is carried on to the next smaller size, so a
    source misses its target by about one of its shortest documents.
    """
    wanted = F.transform(F.array_sort(F.collect_list(F.struct((-F.col("size")).alias("down"), F.col("n"), F.col("rate")))), lambda c: c)
    start = F.struct(F.lit(0.0).alias("carry"), F.array().cast("array<bigint>").alias("copies"))

    def step(state, c):
        size = -c["down"]
        due = state["carry"] + c["n"] * size * c["rate"]
        copies = F.greatest(F.lit(0), F.least(2 * c["n"], F.round(due / size).cast("long")))
        return F.struct((due - copies * size).alias("carry"), F.concat(state["copies"], F.array(copies)).alias("copies"))

    rounded = classes.where("size > 0").groupBy("source").agg(wanted.alias("in_order"))
    rounded = rounded.withColumn("copies", F.aggregate("in_order", start, step, lambda s: s["copies"]))
    flat = rounded.select("source", F.inline(F.arrays_zip("in_order", "copies")))
    return flat.select("source", (-F.col("in_order.down")).alias("size"), F.col("in_order.n").alias("n"), "copies")


def mix_sources(docs: DataFrame, weights: tuple = WEIGHTS, budget: float = BUDGET, most: float = MOST,
                key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Add size, source_size, target, copies (0, 1 or 2) and taken (words).

    A null text or one without words has size 0 and gets one copy, which costs
    nothing. Documents without a source form one of their own. Rows with equal
    keys count as documents of their own. The same input gives the same copies
    again. Columns with the names of added ones are replaced.
    """
    spark = docs.sparkSession
    added = ["size", "source_size", "target", "copies", "taken"]
    kept = [c for c in docs.columns if c.lower() not in added]
    sizes = docs.select(F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
    classes = materialize(sizes.groupBy("source", "size").agg(F.count("*").alias("n")), spark, "mix-classes")
    targets = materialize(source_targets(classes.select("source", (F.col("size") * F.col("n")).alias("words")), weights, budget, most), spark, "mix-targets")
    tilts = solve_tilts(classes.where("size > 0"), targets)
    rated = classes.join(tilts, classes["source"].eqNullSafe(tilts["source"]), "inner").drop(tilts["source"])
    rated = rated.withColumn("rate", _rate(F.col("tilt"), F.col("size")))
    plan = whole_copies(rated).join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")), "left")
    plan = materialize(plan.select(F.col("source").alias("_source"), F.col("size").alias("_words"), "n", F.col("copies").alias("_all"), "source_size", "target"), spark, "mix-plan")

    rows = docs.select(*[F.col(f"`{c}`") for c in kept]).withColumn("_size", word_count(F.col(text)))
    own = F.col(source).eqNullSafe(F.col("_source")) & (F.col("_size") == F.col("_words"))
    filled = rows.where("_size > 0").join(plan, own, "inner")
    parts = F.ceil(F.col("n") / RANKED)
    filled = filled.withColumns({"_draw": F.xxhash64(F.col(key), F.lit(11)), "_parts": parts}).withColumn("_part", F.pmod("_draw", "_parts"))
    rank = F.row_number().over(Window.partitionBy("_source", "_words", "_part").orderBy("_draw", F.col(key)))
    extra = F.pmod("_all", "n")
    share = F.floor(extra * (F.col("_part") + 1) / F.col("_parts")) - F.floor(extra * F.col("_part") / F.col("_parts"))
    copies = F.floor(F.col("_all") / F.col("n")) + F.when(rank <= share, 1).otherwise(0)
    filled = filled.withColumn("copies", copies.cast("int"))
    empty = rows.where("_size = 0").join(F.broadcast(targets.withColumnRenamed("source", "_source")), F.col(source).eqNullSafe(F.col("_source")), "left").withColumn("copies", F.lit(1))
    shape = [*[F.col(f"`{c}`") for c in kept], F.col("_size").alias("size"), "source_size", "target", "copies", (F.col("copies") * F.col("_size")).cast("long").alias("taken")]
    return filled.select(*shape).unionByName(empty.select(*shape))
