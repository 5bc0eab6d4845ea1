"""Near-copies among documents: an exact join on the Jaccard similarity of word shingles.

Two sets that are similar enough share a shingle among their few rarest ones,
their prefixes. A set with a whole prefix of shingles that no other set has is
similar to none and leaves early. Documents with the same set are one class;
classes with the same prefix and size form a group, and only groups meet in
the join. Groups that can reach the similarity by size and position are
expanded into their members, whose whole sets are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stancekit.llm.bloom import bitmap, in_bitmap, split_by
from stancekit.llm.graph import link_similar, similar_sets
from stancekit.llm.tokens import SPACED, mix, shingle_sets, signed, word_runs
from stancekit.session import materialize

#: One shingle in so many is looked up first. A set that has enough of them for
#: itself is done; the others are looked up whole.
FIRST_LOOK = 4
#: Shingles that several sets have are told apart by so many cells, each with the
#: count of its most frequent one. Any order gives right results; rare ones first
#: keep buckets small.
CELLS = 1 << 18


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(CELLS - 1)).astype(np.int64)


def _set_name(shingles: np.ndarray) -> np.uint64:
    """64 bits that tell a set of shingles from others."""
    return mix(np.array([mix(shingles ^ np.uint64(0x5DEECE66D)).sum() + np.uint64(len(shingles))], np.uint64))[0]


def _longs(values: list | np.ndarray) -> pa.Array:
    return pa.array(np.array(values, np.uint64).view(np.int64))


def _row_name(key: str, text: str) -> Column:
    return F.xxhash64(F.col(key), F.col(text))


def _prefix_length(n: Column, percent: int) -> Column:
    """Any so many shingles of a set include one that it shares with each similar set."""
    return n - F.ceil(n * percent / 100) + 1


def _outlines(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """Per row: key, row (a name for key and text), n shingles and unit (their set's name)."""

    def run(batches):
        for batch in batches:
            n, units = [], []
            for _, _, words in word_runs(batch.column(1), SPACED):
                for shingles in shingle_sets(words, size):
                    n.append(len(shingles))
                    units.append(_set_name(shingles) if len(shingles) else 0)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(n, pa.int64()), _longs(units)], names=["key", "row", "n", "unit"])

    kind = dict(docs.dtypes)[key]
    return docs.select(F.col(key).alias("key"), text, _row_name(key, text).alias("row")).mapInArrow(run, f"key {kind}, row long, n long, unit long")


def _first_look(docs: DataFrame, text: str, size: int) -> DataFrame:
    """Rows (unit, shingle) of one in FIRST_LOOK shingles, once per task and unit."""

    def run(batches):
        seen: set[int] = set()
        for batch in batches:
            for _, _, words in word_runs(batch.column(0), SPACED):
                for shingles in shingle_sets(words, size):
                    unit = int(_set_name(shingles)) if len(shingles) else None
                    if unit is not None and unit not in seen:
                        seen.add(unit)
                        some = shingles[shingles % np.uint64(FIRST_LOOK) == 0]
                        yield pa.RecordBatch.from_arrays([_longs(np.full(len(some), unit, np.uint64)), _longs(some)], names=["unit", "shingle"])

    return docs.select(text).mapInArrow(run, "unit long, shingle long")


def _unshared(spots: DataFrame) -> DataFrame:
    """The rows (unit, shingle) whose shingle no other unit has."""
    ends = spots.groupBy("shingle").agg(F.min("unit").alias("unit"), F.max("unit").alias("_last"))
    return ends.where(F.col("unit") == F.col("_last")).select("unit", "shingle")


def _whole_sets(docs: DataFrame, text: str, size: int, wanted: np.ndarray) -> DataFrame:
    """Rows (unit, shingles) of the sets that the bitmap may want, once per task."""

    def run(batches):
        seen: set[int] = set()
        for batch in batches:
            for _, _, words in word_runs(batch.column(0), SPACED):
                units, sets = [], []
                for shingles in shingle_sets(words, size):
                    if len(shingles):
                        unit = _set_name(shingles)
                        if int(unit) not in seen and in_bitmap(np.array([unit]), wanted)[0]:
                            seen.add(int(unit))
                            units.append(unit)
                            sets.append(signed(shingles))
                yield pa.RecordBatch.from_arrays([_longs(units), pa.array(sets, pa.list_(pa.int64()))], names=["unit", "shingles"])

    return docs.select(text).mapInArrow(run, "unit long, shingles array<long>")


def _shared_sets(docs: DataFrame, outlines: DataFrame, text: str, size: int, percent: int) -> tuple[DataFrame, np.ndarray]:
    """Rows (unit, n, shingles) of the sets that may be similar to others, and the counts of the cells.

    The rows hold the shingles that others have too. What is left out stands
    first in the order of rarity.
    """
    spark = docs.sparkSession
    few = F.coalesce("_own", F.lit(0)) < _prefix_length(F.col("n"), percent)
    own = _unshared(_first_look(docs, text, size)).groupBy("unit").agg(F.count("*").alias("_own"))
    units = outlines.where("n > 0").select("unit", "n").distinct()
    wanted = materialize(units.join(own, "unit", "left").where(few).select("unit", "n"), spark, "open-units")
    whole = _whole_sets(docs, text, size, bitmap(wanted, "unit")).dropDuplicates(["unit"]).join(wanted, "unit")
    whole = materialize(whole, spark, "whole-sets")
    # One grouping gives the shingles of one set only, by unit, and the counts of all others, by cell.
    found = whole.select("unit", F.explode("shingles").alias("shingle")).groupBy("shingle")
    found = found.agg(F.min("unit").alias("_unit"), F.max("unit").alias("_last"), F.count("*").alias("many"))
    alone = F.col("_unit") == F.col("_last")
    found = found.select(F.when(alone, F.col("_unit")).alias("unit"), F.when(~alone, F.col("shingle").bitwiseAND(F.lit(CELLS - 1))).alias("cell"), F.when(alone, F.col("shingle")).alias("shingle"), "many")
    found = materialize(found.groupBy("unit", "cell").agg(F.collect_list("shingle").alias("_alone"), F.max("many").alias("many")), spark, "rarity")
    own = found.where("cell is null").select("unit", "_alone")
    shared = whole.join(own, "unit", "left").withColumn("_own", F.size(F.coalesce("_alone", F.array().cast("array<bigint>"))))
    shared = shared.where(few).select("unit", "n", F.when(F.col("_own") > 0, F.array_except("shingles", "_alone")).otherwise(F.col("shingles")).alias("shingles"))
    most = found.where("cell is not null").select("cell", "many").toArrow()
    counts = np.zeros(CELLS, np.int64)
    counts[most["cell"].to_numpy()] = most["many"].to_numpy()
    return materialize(shared, spark, "shared-sets"), counts


def _prefixes(sets: DataFrame, counts: np.ndarray, percent: int) -> DataFrame:
    """Per unit: n, grp and, once per task and group, the shared part of the prefix and its place in the order."""

    def run(batches):
        seen: set[int] = set()
        for batch in batches:
            groups, prefixes, places = [], [], []
            for many, shingles in zip(batch.column(1).to_pylist(), batch.column(2)):
                shingles = shingles.values.to_numpy().view(np.uint64)
                place = many - len(shingles)
                length = many - (many * percent + 99) // 100 + 1 - place
                prefix = shingles[np.lexsort((shingles, counts[_cells(shingles)]))[:length]]
                name = mix(np.array([_set_name(prefix) + np.uint64(many * 2 + 1)], np.uint64)) + np.uint64(place)
                group = int(mix(name)[0])
                groups.append(group)
                places.append(place)
                prefixes.append(None if group in seen else signed(prefix))
                seen.add(group)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), _longs(groups), pa.array(places, pa.int64()), pa.array(prefixes, pa.list_(pa.int64()))], names=["unit", "n", "grp", "place", "prefix"])

    return sets.select("unit", "n", "shingles").mapInArrow(run, "unit long, n long, grp long, place long, prefix array<long>")


def _grouped(docs: DataFrame, key: str, text: str, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Rows (key, row, n, unit) of all documents with shingles or not, and (unit, low, component)."""
    spark = docs.sparkSession
    outlines = materialize(_outlines(docs, key, text, size), spark, "outlines")
    sets, counts = _shared_sets(docs, outlines, text, size, percent)
    units = materialize(_prefixes(sets, counts, percent), spark, "prefixes")
    prefixes = units.where("prefix is not null").select("grp", "n", "place", F.posexplode("prefix").alias("at", "bucket"))
    most = F.col("n") - F.col("place")
    spots = prefixes.select("bucket", "grp", "n", (most - F.col("at")).alias("left"), F.floor(most * 1000 / F.col("n")).alias("weight")).repartition("bucket")
    shared = spots.groupBy("bucket").agg(F.min("grp").alias("_a"), F.max("grp").alias("_b")).where("_a <> _b").select("bucket")
    buckets = materialize(spots.join(shared, "bucket").distinct(), spark, "buckets")

    several = units.groupBy("grp").agg(F.count("*").alias("_many")).where("_many > 1").select("grp")
    open_groups = buckets.select("grp").unionByName(several).distinct()
    members = materialize(units.join(open_groups, "grp").select("grp", "unit"), spark, "open-members")
    linked = link_similar(buckets, members, lambda pairs: similar_sets(pairs, sets, percent), percent)

    lowest = outlines.where("n > 0").groupBy("unit").agg(F.min("key").alias("low"))
    named = lowest.join(linked, "unit", "left").withColumn("component", F.coalesce("component", "unit"))
    return outlines, materialize(named, spark, "named-units")


def group_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 3, percent: int = 90) -> DataFrame:
    """Rows (key, n_shingles, component_id), one for each row of ``docs``.

    Documents link when the Jaccard similarity of their sets of ``size``-word
    shingles is at least ``percent`` / 100. A text with fewer words has one
    shingle, all its words; null, empty and wordless texts have none and link
    with nothing. component_id is the smallest key reachable by links. Rows
    with equal keys are compared each with its own text; a null key stays null
    where no other is reached. Other columns are not returned.
    """
    rows, names = _grouped(docs, key, text, size, percent)
    lowest = names.groupBy("component").agg(F.min("low").alias("component_id"))
    of_unit = names.select("unit", "component").join(lowest, "component").select("unit", "component_id")
    some = rows.where("n > 0").select("key", "n", "unit").join(of_unit, "unit").select("key", "n", "component_id")
    none = rows.where("n = 0").select("key", "n", F.col("key").alias("component_id"))
    return some.unionByName(none).select(F.col("key").alias(key), F.col("n").alias("n_shingles"), "component_id")


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 3, percent: int = 90) -> DataFrame:
    """The documents without near-copies of others, with their own columns.

    Of each component one row with the smallest key stays. Texts without words
    all stay.
    """
    rows, names = _grouped(docs, key, text, size, percent)
    placed = rows.where("n > 0").select("unit", F.struct("key", "row").alias("place")).join(names.select("unit", "component"), "unit")
    kept = placed.groupBy("component").agg(F.min("place").alias("kept"), F.count("*").alias("all")).where(F.col("all") > 1)
    changed = placed.join(kept, "component").select(F.col("place.row").alias("_row"), (F.col("place.row") == F.col("kept.row")).alias("_stays")).distinct()
    changed = materialize(changed, docs.sparkSession, "copies")
    touched, alone = split_by(docs.withColumn("_name", _row_name(key, text)), F.col("_name"), changed, "_row")
    touched = touched.join(changed, F.col("_name") == F.col("_row"), "left")
    single = touched.where("_row is null").unionByName(touched.where("_stays").dropDuplicates(["_name"]))
    return single.select(*docs.columns).unionByName(alone.select(*docs.columns))
