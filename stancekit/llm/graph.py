"""Connected components and similarity links at scale, as joins and groupings.

Nothing here compares all members of a hot bucket with each other or gathers
them in one task. Buckets are worked off in rounds: every member is compared
with a few chosen ones, links join components, and only members of different
components stay open. A last join compares what is still open, so no link
between components is lost.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stancekit.session import materialize


#: Members of a bucket that all its others are compared with in each round: so
#: many of those that have most in common with others, and so many drawn ones.
CENTRAL, DRAWN = 6, 8
#: Longs in a parity sketch of a set.
SKETCH_LONGS = 16


def components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node in ``edges`` (a, b); a component is named by its smallest node.

    Union-find by contraction: each node points to the first of its neighbours
    and itself, and the graph of those pointers replaces the old one until no
    edge is left. Order is by node number, which takes stars in two rounds; from
    the fourth round on every other round uses a random order, which bounds the
    rounds for long chains.
    """
    spark = edges.sparkSession
    ends = lambda x, y: (F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
    left = materialize(edges.where("a <> b").select(*ends("a", "b")).distinct(), spark, "edges")
    found, number = None, 0
    while left.take(1):
        order = lambda c: F.struct(F.xxhash64(c, F.lit(number)) if number > 2 and number % 2 else F.lit(0).cast("long"), c.alias("node"))
        both = left.select("a", "b").unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min(order(F.col("b"))).alias("first"))
        parent = materialize(least.select(F.col("a").alias("from"), F.least("first", order(F.col("a")))["node"].alias("to")), spark, "parents")
        moved = left.join(parent, F.col("a") == F.col("from")).select(F.col("to").alias("a"), "b")
        moved = moved.join(parent, F.col("b") == F.col("from")).select("a", F.col("to").alias("b"))
        left = materialize(moved.where("a <> b").select(*ends("a", "b")).distinct(), spark, "edges")
        if found is None:
            found = parent.select(F.col("from").alias("node"), F.col("to").alias("root"))
        else:
            found = found.join(parent, F.col("root") == F.col("from"), "left").select("node", F.coalesce("to", "root").alias("root"))
        number += 1
    if found is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = materialize(found, spark, "roots")
    names = found.groupBy("root").agg(F.min("node").alias("component"))
    return materialize(found.join(names, "root").select("node", "component"), spark, "components")


def similar_sets(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets have a Jaccard similarity of ``percent`` or more.

    ``sets`` has rows (unit, n, shingles): the size of each whole set, and those
    of its shingles that other sets have too.
    """
    side = lambda end: sets.select(F.col("unit").alias(end), F.col("n").alias(f"_n{end}"), F.col("shingles").alias(f"_s{end}"))
    pairs = pairs.join(side("a"), "a").join(side("b"), "b")
    common = F.size(F.array_intersect("_sa", "_sb"))
    return pairs.where(common * (100 + percent) >= (F.col("_na") + F.col("_nb")) * percent).drop("_na", "_nb", "_sa", "_sb")


def _can_reach(percent: int, n: Column, left: Column, m: Column, other_left: Column) -> Column:
    """Whether two sets of n and m shingles can be similar, when their first common one has so many left from it on."""
    sizes = (n * 100 >= m * percent) & (m * 100 >= n * percent)
    return sizes & (F.least(left, other_left) * (100 + percent) >= (n + m) * percent)


def _shares_enough(percent: int, n: Column, m: Column, shared: Column) -> Column:
    """Whether two sets can be similar that have so many shingles of their prefixes in common.

    What a set holds beyond its prefix is all that can be common besides.
    """
    beyond = F.ceil(F.greatest(n, m) * percent / 100) - 1
    return (shared + beyond) * (100 + percent) >= (n + m) * percent


def sketches_allow(percent: int, n: Column, m: Column, sketch: Column, other: Column) -> Column:
    """Whether two sets of n and m shingles can be similar by their parity sketches.

    Each bit of a sketch tells whether an odd number of the set's shingles fall
    on it. A bit that differs needs a shingle of its own that only one of the
    sets has, so the number of such bits never exceeds that of such shingles.
    """
    differ = reduce(add, [F.bit_count(sketch[k].bitwiseXOR(other[k])) for k in range(SKETCH_LONGS)])
    return differ * (100 + percent) <= (n + m) * (100 - percent)


def link_similar(buckets: DataFrame, members: DataFrame, similar: Callable[[DataFrame], DataFrame], percent: int, rounds: int = 2, prefixes: bool = True,
                 sketches: DataFrame | None = None) -> DataFrame:
    """Rows (unit, component) after linking all similar units that share a bucket.

    ``buckets`` has rows (bucket, grp, n, left, weight): a group of units with n
    shingles each, of which ``left`` can be common with another set from this
    bucket on. Groups with a high ``weight`` stand in the
    middle of others and are compared with all members of a bucket first.
    ``members`` maps each grp to its units; ``similar`` keeps of the pairs (a, b,
    ca, cb) those whose units a and b are similar. With ``prefixes`` the
    buckets are shingles from the sets' prefixes, and their number counts.
    ``sketches`` has rows (grp, size, sketch) for groups of one unit each; with
    them the last join makes only pairs that ``sketches_allow``.
    """
    spark = buckets.sparkSession
    state = materialize(members.select("grp", "unit", F.col("unit").alias("comp")), spark, "members")
    for number in range(rounds + 1):
        draw = lambda c: F.xxhash64(c, F.lit(number))
        if sketches is not None:  # a group's only unit speaks for it
            heads = state.select("grp", F.col("comp").alias("low"), F.col("comp").alias("high"), F.struct("unit", "comp").alias("head"))
        else:
            heads = state.groupBy("grp").agg(F.min("comp").alias("low"), F.max("comp").alias("high"), F.min(F.struct(draw(F.col("unit")), "unit", "comp")).alias("head"))
        rows = buckets.join(heads, "grp").select("bucket", "grp", "n", "left", "weight", "low", "high", F.col("head.unit").alias("unit"), F.col("head.comp").alias("comp"))
        about = F.struct("grp", "n", "left", "unit", "comp").alias("about")
        place = lambda k: F.xxhash64("grp", F.lit(number), F.lit(k))
        # Each draws from its own share of the groups, so they differ.
        central = lambda k: F.when(F.pmod("grp", F.lit(CENTRAL)) == k, F.struct(-F.col("weight"), place(k), about))
        leaders = [F.min(central(k))["about"] for k in range(CENTRAL)] + [F.min(F.struct(place(k), about))["about"] for k in range(DRAWN)]
        opened = rows.groupBy("bucket").agg(F.min("low").alias("_low"), F.max("high").alias("_high"), F.array_distinct(F.array_compact(F.array(*leaders))).alias("leaders")).where("_low <> _high")
        if number < rounds:
            # A group meets its bucket's leaders. It may meet the same leader in
            # few of their common buckets, so a part of the shared shingles is
            # enough here; what is missed comes up again in the last round.
            met = rows.join(opened.select("bucket", F.explode("leaders").alias("lead")), "bucket").where((F.col("grp") != F.col("lead.grp")) & (F.col("comp") != F.col("lead.comp")))
            met = met.withColumn("reach", _can_reach(percent, F.col("n"), F.col("left"), F.col("lead.n"), F.col("lead.left")))
            met = met.groupBy("grp", F.col("lead.unit").alias("b"), F.col("lead.comp").alias("cb")).agg(F.count("*").alias("shared"), F.max("reach").alias("reach"), F.first("n").alias("n"), F.first("lead.n").alias("m"))
            enough = _shares_enough(percent, F.col("n"), F.col("m"), F.col("shared") * 3) if prefixes else F.lit(True)
            met = met.where(F.col("reach") & enough).select("grp", "b", "cb")
            inside = heads.where("low <> high").select("grp", F.col("head.unit").alias("b"), F.col("head.comp").alias("cb"))
            pairs = met.unionByName(inside).join(state, "grp").where("comp <> cb")
            pairs = pairs.select(F.col("unit").alias("a"), "b", F.col("comp").alias("ca"), "cb")
        else:
            columns = ["grp", "n", "left", "low", "high"]
            still = rows.join(opened.select("bucket"), "bucket", "left_semi").select("bucket", *columns)
            if sketches is not None:
                still, columns = still.join(sketches, "grp"), [*columns, "size", "sketch"]
            other = still.select("bucket", *[F.col(c).alias(f"_{c}") for c in columns])
            apart = (F.col("low") != F.col("_low")) | (F.col("high") != F.col("_high")) | (F.col("low") != F.col("high"))
            if sketches is not None:
                apart &= sketches_allow(percent, F.col("size"), F.col("_size"), F.col("sketch"), F.col("_sketch"))
            met = still.join(other, "bucket").where((F.col("grp") < F.col("_grp")) & apart)
            # The first shingle that two similar sets have in common leaves enough
            # others after it, so buckets further on need not bring them together.
            met = met.where(_can_reach(percent, F.col("n"), F.col("left"), F.col("_n"), F.col("_left"))).select("grp", "_grp").distinct()
            inside = heads.where("low <> high").select("grp", F.col("grp").alias("_grp"))
            pairs = met.unionByName(inside).join(state, "grp").select(F.col("unit").alias("a"), F.col("comp").alias("ca"), "_grp")
            pairs = pairs.join(state, F.col("_grp") == F.col("grp")).where(F.col("ca") != F.col("comp"))
            pairs = pairs.select("a", F.col("unit").alias("b"), "ca", F.col("comp").alias("cb"))
        pairs = materialize(pairs, spark, "pairs")
        links = similar(pairs).select(F.col("ca").alias("a"), F.col("cb").alias("b"))
        joined = components(links)
        merged = state.join(joined, F.col("comp") == F.col("node"), "left")
        state = materialize(merged.select("grp", "unit", F.coalesce("component", "comp").alias("comp")), spark, "members")
    return state.select("unit", F.col("comp").alias("component"))
