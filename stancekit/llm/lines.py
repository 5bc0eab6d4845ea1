"""Remove lines that repeat, exactly or nearly, across a corpus.

Lines are compared by their sets of short character runs. A MinHash signature
of each distinct line is cut into bands; lines that agree in a band meet, the
exact Jaccard similarity of their sets decides, and of each component of
similar lines one stays. Small sketches of the sets bound their similarity
from above, so most pairs that only look alike never travel as text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancekit.llm.bloom import bitmap, in_bitmap, split_by
from stancekit.llm.graph import SKETCH_LONGS, link_similar, sketches_allow
from stancekit.llm.rows import add_columns
from stancekit.llm.tokens import _BYTE_CODES, chunks, mix, powers, signed, text_bytes
from stancekit.session import materialize

#: Length in bytes of a shingle; each starts at a character. A shorter line is one shingle.
SHINGLE = 8
#: Bands and signature values in each: at a similarity of 0.8 a pair meets with a chance of 0.995.
BANDS, VALUES = 10, 4
#: Texts taken together, in bytes: so few that their hashes stay in a core's cache.
RUN_BYTES = 150_000


class Lines:
    """The lines of a run of texts that are not blank, and their shingles."""

    def __init__(self, data: np.ndarray, at: np.ndarray):
        n = len(data)
        breaks = np.flatnonzero(data == 10)
        start = np.union1d(at[:-1], breaks + 1)
        start = start[start < n]
        end = np.minimum(np.append(start[1:], n), np.append(breaks, n)[np.searchsorted(breaks, start)])
        text = np.searchsorted(at, start, side="right") - 1
        number = np.arange(len(start)) - np.searchsorted(start, at[text])
        filled = np.concatenate(([0], np.cumsum((data != 32) & ((data < 9) | (data > 13)))))
        keep = filled[end] > filled[start]
        self.text, self.number, start, end = text[keep], number[keep], start[keep], end[keep]
        self.data, self.start, self.end = data, start, end
        # The shingles of all lines, one after the other.
        up, down = powers(n + 1)
        running = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[data] * up[:n], dtype=np.uint64)))
        inside = np.zeros(n + 1, np.int8)
        np.add.at(inside, start, 1)
        np.add.at(inside, np.maximum(end - SHINGLE, start) + 1, -1)
        spots = np.flatnonzero((np.cumsum(inside[:-1]) > 0) & ((data & 0xC0) != 0x80))
        self.first = np.searchsorted(spots, np.append(start, n))
        stops = spots + SHINGLE
        short = end - start < SHINGLE
        stops[self.first[:-1][short]] = end[short]
        self.shingles = mix((running[stops] - running[spots]) * down[spots])
        #: A name for each line by all its shingles.
        self.unit = mix(np.add.reduceat(self.shingles, self.first[:-1])) if len(start) else np.zeros(0, np.uint64)

    def strings(self, which: np.ndarray) -> pa.Array:
        """The chosen lines as text."""
        return pa.array([self.data[a:b].tobytes() for a, b in zip(self.start[which], self.end[which])], pa.binary()).cast(pa.string())

    def marks(self) -> tuple[np.ndarray, int]:
        """The distinct shingles of each line, sorted: the line's number, then as many bits of the shingle as fit.

        Also the number of bits that belong to the shingle.
        """
        room = 64 - max(1, len(self.unit).bit_length())
        line = np.repeat(np.arange(len(self.unit), dtype=np.uint64), np.diff(self.first))
        names = np.sort((line << np.uint64(room)) | (self.shingles >> np.uint64(64 - room)))
        return names[np.concatenate(([True], names[1:] != names[:-1]))[: len(names)]], room

    def sketches(self) -> tuple[np.ndarray, np.ndarray]:
        """The number of distinct shingles of each line, and their parity sketches."""
        names, room = self.marks()
        line = (names >> np.uint64(room)).astype(np.int64)
        sketch = np.zeros(len(self.unit) * SKETCH_LONGS, np.uint64)
        # A shingle's highest bits, which are there however many lines stand together.
        place = names >> np.uint64(room - 16)
        word = line * SKETCH_LONGS + ((place >> np.uint64(6)) % np.uint64(SKETCH_LONGS)).astype(np.int64)
        np.bitwise_xor.at(sketch, word, np.uint64(1) << (place & np.uint64(63)))
        return np.bincount(line, minlength=len(self.unit)), sketch.reshape(-1, SKETCH_LONGS)

    def bands(self, which: np.ndarray) -> np.ndarray:
        """Band keys of the chosen lines: the least shingle of each of BANDS * VALUES hash ranges."""
        size = BANDS * VALUES
        many = np.diff(self.first)[which]
        spots = np.repeat(self.first[which] - np.concatenate(([0], np.cumsum(many)[:-1])), many) + np.arange(many.sum())
        found = self.shingles[spots]
        cell = np.repeat(np.arange(len(which)), many) * size + (found >> np.uint64(32)).astype(np.int64) % size
        empty = np.uint64(2**64 - 1)
        least = np.full(len(which) * size, empty)
        np.minimum.at(least, cell, found)
        least = least.reshape(-1, size)
        for step in range(2 * size - 1, -1, -1):  # an empty range takes over its right neighbour's value
            k = step % size
            least[:, k] = np.where(least[:, k] == empty, least[:, (k + 1) % size], least[:, k])
        keys = np.zeros((len(which), BANDS), np.uint64)
        for b in range(BANDS):
            key = np.full(len(which), np.uint64(b + 1))
            for v in range(VALUES):
                key = mix(key * np.uint64(0x9E3779B97F4A7C15) + least[:, b * VALUES + v])
            keys[:, b] = key
        return keys


def _runs(texts: pa.Array) -> Iterator[tuple[int, Lines]]:
    for i, _, data, at in chunks(texts, RUN_BYTES):
        if len(data):
            yield i, Lines(data, at)


def _new(units: np.ndarray, seen: set[int]) -> np.ndarray:
    """First places of the units that are not in ``seen``, which gets them."""
    names, first = np.unique(units, return_index=True)
    fresh = np.array([u not in seen for u in names.tolist()], bool)
    seen.update(names[fresh].tolist())
    return np.sort(first[fresh])


def _outlines(docs: DataFrame) -> DataFrame:
    """Rows (key, doc, line, unit, bands) of all lines; bands stand once per task and unit."""

    def run(batches):
        seen: set[int] = set()
        for batch in batches:
            for i, lines in _runs(batch.column(2)):
                new = _new(lines.unit, seen)
                many = np.zeros(len(lines.unit) + 1, np.int32)
                many[new + 1] = BANDS
                missing = np.ones(len(lines.unit) + 1, bool)
                missing[new] = False
                offsets = pa.array(np.cumsum(many, dtype=np.int32), mask=np.append(missing[:-1], False))
                bands = pa.ListArray.from_arrays(offsets, pa.array(signed(lines.bands(new).ravel())))
                rows = pa.array(lines.text + i)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), pa.array(lines.number), pa.array(signed(lines.unit)), bands], names=["key", "doc", "line", "unit", "bands"])

    kind = dict(docs.dtypes)["key"]
    return docs.mapInArrow(run, f"key {kind}, doc long, line long, unit long, bands array<long>")


def _line_texts(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Rows (unit, line, size, sketch) of the lines that the bitmap may want, once per task."""

    def run(batches):
        seen: set[int] = set()
        for batch in batches:
            for _, lines in _runs(batch.column(2)):
                some = np.flatnonzero(in_bitmap(lines.unit, wanted))
                new = some[_new(lines.unit[some], seen)]
                if len(new):
                    texts = lines.strings(new)
                    data, at = text_bytes(texts)
                    size, sketch = Lines(data, at).sketches()
                    sketch = pa.ListArray.from_arrays(np.arange(len(new) + 1, dtype=np.int32) * SKETCH_LONGS, pa.array(signed(sketch.ravel())))
                    yield pa.RecordBatch.from_arrays([pa.array(signed(lines.unit[new])), texts, pa.array(size), sketch], names=["unit", "line", "size", "sketch"])

    return docs.mapInArrow(run, "unit long, line string, size long, sketch array<long>")


def _similar_lines(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (ca, cb) of lines a and b whose sets of shingles have a Jaccard similarity of ``percent`` / 100 or more.

    Sketches sort out most pairs first. Lines of the others travel as text,
    which takes an eighth of the room of their shingles.
    """

    def run(batches):
        for batch in batches:
            sides = [text_bytes(batch.column(k)) for k in (2, 3)]
            run_of = np.cumsum(sum(np.diff(at) for _, at in sides)) // RUN_BYTES
            borders = [0, *(np.flatnonzero(np.diff(run_of)) + 1).tolist(), batch.num_rows]
            enough = np.zeros(batch.num_rows, bool)
            for i, j in zip(borders[:-1], borders[1:]):
                if i < j:
                    (x, room), (y, _) = (Lines(data[at[i] : at[j]], at[i : j + 1] - at[i]).marks() for data, at in sides)
                    both = np.sort(np.concatenate((x, y)))
                    common, both = (np.bincount((k >> np.uint64(room)).astype(np.int64), minlength=j - i) for k in (both[1:][both[1:] == both[:-1]], both))
                    enough[i:j] = common * (100 + percent) >= both * percent
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["ca", "cb"]).filter(pa.array(enough))

    for end in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("unit").alias(end), F.col("size").alias(f"_n{end}"), F.col("sketch").alias(f"_s{end}")), end)
    pairs = pairs.where(sketches_allow(percent, F.col("_na"), F.col("_nb"), F.col("_sa"), F.col("_sb"))).select("a", "b", "ca", "cb")
    pairs = pairs.join(texts.select(F.col("unit").alias("a"), F.col("line").alias("_a")), "a")
    pairs = pairs.join(texts.select(F.col("unit").alias("b"), F.col("line").alias("_b")), "b")
    return pairs.select("ca", "cb", "_a", "_b").mapInArrow(run, "ca long, cb long")


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Rows (doc, lines): numbers of the lines to remove from each document that has any.

    ``docs`` has the columns key, doc (a long that names the row) and text. Of
    each component of lines with a similarity of ``percent`` / 100 the one
    with the smallest (key, doc, line) stays.
    """
    spark = docs.sparkSession
    outlines = materialize(_outlines(docs), spark, "lines")
    spots = outlines.where("bands is not null").select(F.explode("bands").alias("bucket"), "unit").repartition("bucket")
    shared = spots.groupBy("bucket").agg(F.min("unit").alias("_a"), F.max("unit").alias("_b")).where("_a <> _b").select("bucket")
    one = F.lit(1).cast("long")
    buckets = materialize(spots.join(shared.hint("shuffle_hash"), "bucket").distinct().select("bucket", F.col("unit").alias("grp"), *[one.alias(c) for c in ("n", "left", "weight")]), spark, "line-buckets")
    members = materialize(buckets.select("grp", F.col("grp").alias("unit")).distinct(), spark, "open-lines")
    texts = _line_texts(docs, bitmap(members, "unit")).join(members.select("unit"), "unit", "left_semi").dropDuplicates(["unit"])
    texts = materialize(texts, spark, "line-texts")
    linked = link_similar(buckets, members, lambda pairs: _similar_lines(pairs, texts, percent), percent, prefixes=False,
                          sketches=texts.select(F.col("unit").alias("grp"), "size", "sketch"))

    places = outlines.select("unit", F.struct("key", "doc", "line").alias("place"))
    units = places.groupBy("unit").agg(F.min("place").alias("first"), F.count("*").alias("n")).join(linked, "unit", "left").withColumn("component", F.coalesce("component", "unit"))
    units = materialize(units, spark, "line-units")
    kept = units.groupBy("component").agg(F.min("first").alias("kept"), F.sum("n").alias("all")).where(F.col("all") > 1)
    repeated = units.join(kept, "component").select("unit", "kept")
    gone = places.join(repeated, "unit").where(~F.col("place").eqNullSafe(F.col("kept")))
    return gone.groupBy(F.col("place.doc").alias("doc")).agg(F.collect_set("place.line").alias("lines"))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """``docs`` with each repeated line kept only where it stands first, and dropped_lines.

    Order is by key, then by line. Blank lines stay everywhere; a line of
    fewer than 8 bytes repeats only exactly, but for the case of A-Z. Null and
    empty texts stay as they are; a text may become empty. Rows with equal key and text count as one document and keep the
    same lines. A column named dropped_lines is replaced.
    """
    name = F.xxhash64(F.col(key), F.col(text))
    found = repeated_lines(docs.select(F.col(key).alias("key"), name.alias("doc"), F.col(text).alias("text")), percent)
    found = materialize(found.select(F.col("doc").alias("_doc"), F.col("lines").alias("_lines")), docs.sparkSession, "repeated-lines")
    touched, clean = split_by(docs.withColumn("_name", name), F.col("_name"), found, "_doc")
    touched = touched.join(found, F.col("_name") == F.col("_doc"), "left").drop("_name", "_doc")

    def compute(texts: pa.Array, gone: list) -> list[pa.Array]:
        out = texts.to_pylist()
        for i, numbers in enumerate(gone):
            if numbers:
                drop = set(numbers)
                out[i] = "\n".join(line for k, line in enumerate(out[i].split("\n")) if k not in drop)
        return [pa.array(out, pa.string()), pa.array([len(g or ()) for g in gone], pa.int64())]

    cleaned = add_columns(touched, text, f"`{text}` string, dropped_lines long", compute, uses=["_lines"])
    order = [c for c in docs.columns if c.lower() != "dropped_lines"] + ["dropped_lines"]
    rest = clean.drop("_name", "dropped_lines").withColumn("dropped_lines", F.lit(0).cast("long"))
    return cleaned.select(*order).unionByName(rest.select(*order))
