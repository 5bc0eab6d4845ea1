"""Links between near-equal vectors, found exactly with cover trees.

A cover tree has nested levels of centres whose radii halve from level to
level. Two trees are walked down together; a pair of centres is dropped with
all below it when even the nearest vectors under them are too far apart. The
top level is built over the whole table: it deals the vectors into cells,
large cells into blocks, and only pairs of blocks within reach are walked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancekit.llm.graph import components
from stancekit.session import materialize

#: Vectors in a block, about, and centres of the top level at most.
BLOCK_ROWS, TOP_CENTRES = 2048, 4096
#: Room for rounding in distance bounds; the cosine itself decides.
SLACK = 1e-7


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Distances between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * (x @ y.T), 0))


class CoverTree:
    """Levels of centres over unit vectors; the last level holds every vector."""

    def __init__(self, x: np.ndarray):
        apart = _distances(x, x)
        np.fill_diagonal(apart, 0)
        self.centres, self.parents = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
        radius = 1.0
        while len(self.centres[-1]) < len(x):
            last = self.centres[-1]
            new = last.tolist()
            covered = (apart[:, last] <= radius).any(1)
            for i in range(len(x)):
                if not covered[i] or radius < 0.05:
                    if i not in new[: len(last)]:
                        new.append(i)
                    covered |= apart[i] <= radius
            level = np.array(new)
            self.parents.append(apart[np.ix_(level, last)].argmin(1))
            self.parents[-1][: len(last)] = np.arange(len(last))
            self.centres.append(level)
            radius /= 2
        # How far the vectors below each centre reach.
        self.reach = [np.zeros(len(c)) for c in self.centres]
        owner = np.empty(len(x), np.int64)
        owner[self.centres[-1]] = np.arange(len(x))
        for k in range(len(self.centres) - 1, 0, -1):
            owner = self.parents[k][owner]
            np.maximum.at(self.reach[k - 1], owner, apart[self.centres[k - 1][owner], np.arange(len(x))])


def close_pairs(x: np.ndarray, y: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of ``x`` and ``y`` with a cosine of ``least`` or more."""
    nx, ny = np.sqrt((x * x).sum(1)), np.sqrt((y * y).sum(1))
    ux, uy = x / nx[:, None], y / ny[:, None]
    a, b = CoverTree(ux), CoverTree(uy)
    limit = np.sqrt(max(2 - 2 * least, 0)) + SLACK
    alive = np.ones((1, 1), bool)
    for k in range(max(len(a.centres), len(b.centres))):
        i, j = min(k, len(a.centres) - 1), min(k, len(b.centres) - 1)
        if k:
            alive = alive[a.parents[i]] if i == k else alive
            alive = alive[:, b.parents[j]] if j == k else alive
        rows, columns = np.flatnonzero(alive.any(1)), np.flatnonzero(alive.any(0))
        if not len(rows):
            return rows, rows
        apart = _distances(ux[a.centres[i][rows]], uy[b.centres[j][columns]])
        alive[np.ix_(rows, columns)] &= apart <= limit + a.reach[i][rows][:, None] + b.reach[j][columns]
    left, right = np.nonzero(alive)
    left, right = a.centres[-1][left], b.centres[-1][right]
    true = np.concatenate([np.einsum("ij,ij->i", x[left[s : s + 100_000]], y[right[s : s + 100_000]]) for s in range(0, len(left), 100_000)] or [np.zeros(0)])
    keep = true / (nx[left] * ny[right]) >= least
    return left[keep], right[keep]


def _roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The first vector that each one reaches over the pairs."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _walk(table: pa.Table, least: float) -> pa.Table:
    """Links between the two blocks of a pair, or within one: weighted counts, and a way to the first vector reached."""
    side, unit, copies = (table[c].to_numpy() for c in ("side", "unit", "copies"))
    flat = table["vector"].combine_chunks()
    x = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(side), -1)
    a, b = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
    left, right = close_pairs(x[a], x[b if len(b) else a], least) if len(a) else (a, a)
    left, right = a[left], (b if len(b) else a)[right]
    links = np.bincount(left, copies[right], len(side))
    links += np.bincount(right, copies[left], len(side)) if len(b) else -np.bincount(left[left == right], copies[left[left == right]], len(side))
    some = np.flatnonzero(links > 0)
    root = _roots(len(side), left, right)
    return pa.table({"unit": pa.array(unit[some]), "links": pa.array(links[some].astype(np.int64)), "other": pa.array(unit[root[some]])})


def link_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", least: float = 0.93) -> DataFrame:
    """Rows (key, n_links, component_id, kept), one for each row of ``vectors``.

    Two vectors link when their labels are equal and not null and their cosine
    in double precision is ``least`` or more. Vectors that are null, zero or
    hold null or non-finite values link with nothing, nor do vectors of
    different lengths. component_id is the smallest key reachable by links;
    kept tells whether that is the row's own. Rows with equal keys count as
    vectors of their own; a null key stays null where no other is reached.
    Other columns are not returned.
    """
    spark = vectors.sparkSession
    v = F.col(vector)
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    usable = F.coalesce(fine & F.col(label).isNotNull(), F.lit(False))
    place = F.xxhash64(F.col(label), F.size(v))
    rows = vectors.select(F.col(key).alias("key"), F.when(usable, F.xxhash64(F.col(label), v)).alias("unit"), F.when(usable, place).alias("place"), F.when(usable, v).alias("vector"))
    units = materialize(rows.where("unit is not null").groupBy("unit").agg(F.count("*").alias("copies"), F.min("key").alias("low"), F.first("place").alias("place"), F.first("vector").alias("vector")), spark, "vectors")

    many = units.count()
    top = units.orderBy(F.xxhash64("unit", F.lit(1)), "unit").limit(min(TOP_CENTRES, many // BLOCK_ROWS + 1)).select("place", "vector").collect()
    centres: dict[int, tuple[list[int], np.ndarray]] = {}
    for p in {r["place"] for r in top}:
        own = [i for i, r in enumerate(top) if r["place"] == p]
        x = np.array([top[i]["vector"] for i in own], np.float64)
        centres[p] = (own, x / np.sqrt((x * x).sum(1))[:, None])

    def nearest(batches):
        for batch in batches:
            cells, far = np.full(batch.num_rows, -1, np.int64), np.full(batch.num_rows, 2.0)
            places = batch.column(2).to_numpy()
            for p in np.unique(places):
                if p in centres:
                    own = np.flatnonzero(places == p)
                    x = np.array(batch.column(3).take(pa.array(own)).to_pylist(), np.float64)
                    apart = _distances(x / np.sqrt((x * x).sum(1))[:, None], centres[p][1])
                    cells[own], far[own] = np.array(centres[p][0])[apart.argmin(1)], apart.min(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells), pa.array(far)], names=["unit", "copies", "place", "vector", "cell", "far"])

    kind = dict(units.dtypes)["vector"]
    placed = units.select("unit", "copies", "place", "vector").mapInArrow(nearest, f"unit long, copies long, place long, vector {kind}, cell long, far double")
    placed = materialize(placed, spark, "placed-vectors")
    sizes = placed.groupBy("place", "cell").agg(F.count("*").alias("n"), F.max("far").alias("reach"))
    sizes = materialize(sizes.withColumn("parts", F.ceil(F.col("n") / BLOCK_ROWS)), spark, "cells")
    blocks = sizes.select("place", "cell", "reach", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    other = blocks.select("place", *[F.col(c).alias(f"_{c}") for c in ("cell", "reach", "part")])
    limit = float(np.sqrt(max(2 - 2 * least, 0))) + SLACK
    unit_vectors = {i: x[k].tolist() for own, x in centres.values() for k, i in enumerate(own)}
    gaps = spark.createDataFrame([(i, x) for i, x in unit_vectors.items()] + [(-1, None)], "cell long, centre array<double>")
    dot = F.aggregate(F.zip_with("centre", "_centre", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    apart = F.coalesce(F.sqrt(F.greatest(2 - 2 * dot, F.lit(0.0))), F.lit(0.0))
    pairs = blocks.join(other, "place").where((F.col("cell") < F.col("_cell")) | ((F.col("cell") == F.col("_cell")) & (F.col("part") <= F.col("_part"))))
    pairs = pairs.join(F.broadcast(gaps), "cell").join(F.broadcast(gaps.select(F.col("cell").alias("_cell"), F.col("centre").alias("_centre"))), "_cell")
    pairs = pairs.where(apart <= F.col("reach") + F.col("_reach") + limit)
    pairs = materialize(pairs.select("place", "cell", "part", "_cell", "_part", F.xxhash64("place", "cell", "part", "_cell", "_part").alias("pair")), spark, "block-pairs")

    dealt = placed.join(sizes.select("place", "cell", "parts"), ["place", "cell"]).withColumn("part", F.pmod(F.xxhash64("unit", F.lit(2)), "parts"))
    first = pairs.select("place", "cell", "part", "pair", F.lit(0).alias("side"))
    second = pairs.where("cell <> _cell or part <> _part").select("place", F.col("_cell").alias("cell"), F.col("_part").alias("part"), "pair", F.lit(1).alias("side"))
    sent = dealt.join(first.unionByName(second), ["place", "cell", "part"]).select("pair", "side", "unit", "copies", "vector")
    found = materialize(sent.groupBy("pair").applyInArrow(lambda t: _walk(t, least), "unit long, links long, other long"), spark, "vector-links")

    links = found.groupBy("unit").agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("unit").alias("a"), F.col("other").alias("b")))
    named = units.select("unit", "copies", "low").join(links, "unit", "left").join(joined, F.col("unit") == F.col("node"), "left")
    named = materialize(named.select("unit", "low", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "unit").alias("component")), spark, "named-vectors")
    lowest = named.groupBy("component").agg(F.min("low").alias("component_id"))
    values = named.join(lowest, "component").select("unit", "n_links", "component_id")
    alone = rows.where("unit is null").select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    out = rows.where("unit is not null").select("key", "unit").join(values, "unit").select("key", "n_links", "component_id").unionByName(alone)
    return out.select(F.col("key").alias(key), "n_links", "component_id", F.coalesce(F.col("key") == F.col("component_id"), F.lit(False)).alias("kept"))
