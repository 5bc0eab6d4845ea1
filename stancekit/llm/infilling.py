"""Rearrange documents for fill-in-the-middle training, and put them together again.

A text is cut at two ranks of its units. An indexable skip list finds the
cuts: its lowest lane has a link over each unit, each lane above links one in
FAN nodes of the lane below, and every link carries how many units and how many
code points it passes. Descending by the accumulated widths reaches a rank in
few steps and tells its place in the text exactly.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stancekit.llm.rows import add_columns

#: Nodes of a lane that one link of the next lane passes, on average.
FAN = 16
#: Marks before the prefix, the suffix and the middle. A text that holds one stays as it is.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of the texts that are rearranged, and percent of these that begin with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20


class SkipList:
    """Finds the code point at which a unit of a text begins."""

    def __init__(self, widths: np.ndarray):
        """``widths`` holds the code points of each unit, in order."""
        self.units, self.length = len(widths), int(widths.sum(dtype=np.int64))
        # Lowest lane first: unit width, code-point width, and where each node stands in the lane below.
        self.lanes = [(None, widths, None)]
        draw = np.random.default_rng(len(widths))
        while len(self.lanes[-1][1]) > 2 * FAN:
            units, points, _ = self.lanes[-1]
            steps = np.cumsum(draw.geometric(1 / FAN, 2 * len(points) // FAN + 8))
            down = np.concatenate(([0], steps[steps < len(points)]))
            many = np.diff(np.append(down, len(points))) if units is None else np.add.reduceat(units, down)
            self.lanes.append((many, np.add.reduceat(points, down, dtype=np.int64), down))

    def place(self, rank: int) -> int:
        """The code point before which ``rank`` units lie."""
        node = passed = place = 0
        for units, points, down in reversed(self.lanes):
            if units is None:  # every link passes one unit
                return place + int(points[node:node + rank - passed].sum(dtype=np.int64))
            while node < len(units) and passed + units[node] <= rank:
                passed, place, node = passed + int(units[node]), place + int(points[node]), node + 1
            if node == len(units):
                return place
            node = int(down[node])
        return place


def unit_widths(text: str, unit: str | None) -> np.ndarray:
    """Code points of each unit: those that match ``unit`` and what lies before them, or every code point."""
    if unit is None:
        return np.ones(len(text), np.uint8)
    ends = [m.end() for m in re.finditer(unit, text) if m.end() > m.start()]
    if text and (not ends or ends[-1] < len(text)):
        ends.append(len(text))
    return np.diff(np.array([0, *ends], np.int64))


def draws(key, seed: str) -> list[int]:
    """Four numbers below 2**32 that depend on the key and the seed alone."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def rearrange(text: str, numbers: list[int], unit: str | None = None) -> tuple[str, str, int | None, int | None, int]:
    """(output, form, prefix and middle in code points, units) of one text."""
    widths = unit_widths(text, unit)
    n = len(widths)
    if not text or numbers[2] % 100 >= REARRANGED or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return text, "plain", None, None, n
    cuts = SkipList(widths)
    a, b = (cuts.place(rank) for rank in sorted(h % (n + 1) for h in numbers[:2]))
    before, middle, after = text[:a], text[a:b], text[b:]
    if numbers[3] % 100 < SUFFIX_FIRST:
        return f"{SUFFIX}{after}{PREFIX}{before}{MIDDLE}{middle}", "spm", a, b - a, n
    return f"{PREFIX}{before}{SUFFIX}{after}{MIDDLE}{middle}", "psm", a, b - a, n


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: str = "1", unit: str | None = None) -> DataFrame:
    """Add output, form, prefix_chars, middle_chars and n (the text's units) to every document.

    Form ``psm`` is prefix, suffix, middle; ``spm`` starts with the suffix;
    ``plain`` is the text as it was, with null widths. Units are code points, or
    what the regular expression ``unit`` matches. Cuts and forms depend on the
    key and the seed alone, so reruns agree and repeated rows stay equal. Null
    texts count as empty and give an empty output; a null key counts as ''.
    Columns with the names of added ones are replaced.
    """
    source = docs.withColumn("output", F.col(f"`{key}`"))  # the key goes in by that name and comes out as text

    def compute(texts: pa.Array, keys: list) -> list[pa.Array]:
        rows = [rearrange(t or "", draws(k, seed), unit) for t, k in zip(texts.to_pylist(), keys)]
        output, form, before, middle, n = zip(*rows) if rows else ((),) * 5
        return [pa.array(output, pa.string()), pa.array(form, pa.string()), pa.array(before, pa.int64()), pa.array(middle, pa.int64()), pa.array(n, pa.int64())]

    return add_columns(source, text, "output string, form string, prefix_chars long, middle_chars long, n long", compute, uses=["output"])


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` was given."""
    part = lambda i: F.get(F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}"), i)
    return F.when(form == "plain", output).when(form == "psm", F.concat(part(1), part(3), part(2))).otherwise(F.concat(part(2), part(3), part(1)))
