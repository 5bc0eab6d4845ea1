"""Word splitting and hashing over whole Arrow batches of UTF-8 text.

Word borders are ASCII characters in every definition used here, so words can
be cut on the raw bytes of a batch with numpy, without a Python object per
word. Letters A-Z count as a-z. A word is known by a 64-bit hash of its bytes:
two different words share one with a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are taken together until they reach this many bytes; a longer text
# makes a chunk of its own, so no text is ever cut.
CHUNK_BYTES = 1_000_000

_rng = np.random.default_rng(20240229)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]
_BASE = 0x9E3779B97F4A7C15 | 4 | 1
_SHINGLE_CODES = _rng.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def _alphabet(is_word) -> np.ndarray:
    table = _BYTE_CODES.copy()
    table[[not is_word(b) for b in range(256)]] = 0
    return table


#: Everything but ASCII white space.
SPACED = _alphabet(lambda b: b != 32 and not 9 <= b <= 13)
#: ASCII letters and digits, and every character beyond ASCII.
LETTERS = _alphabet(lambda b: 48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, ``n`` at least."""
    if len(_powers.get("up", ())) < n:
        n = max(n, 1 << 16)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            run = np.full(n, np.uint64(base))
            run[0] = 1
            _powers[name] = np.cumprod(run, dtype=np.uint64)
    return _powers["up"], _powers["down"]


@dataclass
class Words:
    """The words of a run of texts, in order."""

    data: np.ndarray  # the texts' bytes, one after the other
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    hash: np.ndarray  # 64-bit hash of each word
    first: np.ndarray  # first word of each text, and the number of all words at the end

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def strings(self, which: np.ndarray) -> list[str]:
        """The chosen words as text, A-Z lower-cased."""
        raw = self.data.tobytes()
        return [raw[a:b].decode("utf-8", "replace").translate(LOWER) for a, b in zip(self.start[which].tolist(), self.end[which].tolist())]


LOWER = {c: c + 32 for c in range(65, 91)}


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and the offset of each text in them; null counts as empty."""
    texts = pc.fill_null(texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts, "")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, at - at[0]


def split_words(data: np.ndarray, at: np.ndarray, alphabet: np.ndarray) -> Words:
    """Words of the texts whose bytes lie between the offsets ``at``."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(0, np.uint64), np.zeros(len(at), np.int64))
    codes = alphabet[data]
    inside = codes != 0
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    borders = at[(at > 0) & (at < len(data))]
    opens[borders] = inside[borders]
    closes[borders - 1] = inside[borders - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    if len(start):
        up, down = powers(len(data) + 1)
        codes *= up[: len(data)]
        hashes = mix(np.add.reduceat(codes, start) * down[start])
    else:
        hashes = np.zeros(0, np.uint64)
    return Words(data, start, end, hashes, np.searchsorted(start, at))


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Whole texts in runs of about ``size`` bytes: first text, last text + 1, bytes, offsets."""
    data, at = text_bytes(texts)
    i, n = 0, len(at) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(at, at[i] + size, side="right")) - 1)
        yield i, j, data[at[i] : at[j]], at[i : j + 1] - at[i]
        i = j


def word_runs(texts: pa.Array, alphabet: np.ndarray) -> Iterator[tuple[int, int, Words]]:
    """``chunks`` with their words."""
    for i, j, data, at in chunks(texts):
        yield i, j, split_words(data, at, alphabet)


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Order-dependent hash of each ``size`` consecutive word hashes."""
    n = len(words) - size + 1
    out = words[:n] * _SHINGLE_CODES[0]
    for k in range(1, size):
        out = mix(out) + words[k : k + n] * _SHINGLE_CODES[k % 64]
    return mix(out)


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Sorted distinct shingles of ``size`` words for each text.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    joined = windows(words.hash, size) if len(words.hash) >= size else np.zeros(0, np.uint64)
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= size:
            found = np.sort(joined[a : b - size + 1])
            out.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        else:
            out.append(windows(words.hash[a:b], b - a) if b > a else np.zeros(0, np.uint64))
    return out


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as signed integers, Spark's long."""
    return x.view(np.int64)


class HashTable:
    """Finds the members of a fixed set of 64-bit hashes in long arrays."""

    def __init__(self, members):
        self.members = np.unique(np.asarray(members, np.uint64))
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.members & np.uint64(0xFFFFF)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` that hold a member, and which member."""
        at = np.flatnonzero(self.seen[hashes & np.uint64(0xFFFFF)])
        if not len(at):
            return at, at
        which = np.minimum(np.searchsorted(self.members, hashes[at]), len(self.members) - 1)
        hit = self.members[which] == hashes[at]
        return at[hit], which[hit]


def word_hash(word: str) -> int:
    """Hash of one word, as ``split_words`` gives it."""
    data = np.frombuffer(word.encode(), np.uint8)
    up, _ = powers(len(data) + 1)
    return int(mix(np.array([(_BYTE_CODES[data] * up[: len(data)]).sum()], np.uint64))[0])
