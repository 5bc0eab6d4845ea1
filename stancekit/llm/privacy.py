"""Personal data in texts: strict patterns, and a semi-Markov CRF for their variants.

The patterns find e-mail addresses, IP addresses, card numbers and telephone
numbers in their usual form. The conditional random field scores whole
candidate spans, so it can weigh a span's overall shape, digit count or
checksum, and picks borders and kinds of all spans of a stretch together. It
learns from the patterns' own finds and from other ways to write them.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancekit.llm.rows import add_columns
from stancekit.llm.tokens import text_bytes

KINDS = ("email", "ip", "card", "phone")

_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NAME_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _digits(s: str) -> str:
    return "".join(c for c in s if "0" <= c <= "9")


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of every pattern match, leftmost and without overlap within a kind."""
    found = []
    over = 0
    for m in _EMAIL_DOMAIN.finditer(text):
        at = start = m.start()
        while start > over and text[start - 1] in _NAME_CHARS:
            start -= 1
        if start < at:
            found.append((start, m.end(), 0))
            over = m.end()
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), m.end(), 1))
    for m in _CARD.finditer(text):
        if 12 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            found.append((m.start(), m.end(), 2))
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            found.append((m.start(), m.end(), 3))
    return sorted(found, key=_place)


def _place(span: tuple[int, int, int]) -> tuple[int, int]:
    """Spans are listed by their start, then by kind."""
    return span[0], span[2]


# Stretches that can hold an entity: words with a digit or @ in them, with the
# words of brackets, dots, dashes and other punctuation between them.
_WORD = re.compile(r"\S+")
_MARK = re.compile(r"[0-9@]")
_PUNCTUATION = re.compile(r"[\W_]+")
_PIECE = re.compile(r"[A-Za-z]+|[0-9]+|\s|.", re.S)
#: The longest entity, in pieces (runs of letters, runs of digits, single characters).
LONGEST = 14
#: Candidate spans are held for so many pieces at a time, so one text without spaces needs little more memory.
BLOCK = 2000


def stretches(text: str) -> list[tuple[int, int]]:
    """Where entities can be."""
    out: list[list[int]] = []
    reach = -1  # where the last stretch ends, with the punctuation after it
    for m in _WORD.finditer(text):
        joins = m.start() - reach == 1 and bool(out)
        if _MARK.search(m[0]):
            if joins:
                out[-1][1] = m.end()
            else:
                out.append([m.start(), m.end()])
            reach = m.end()
        elif joins and _PUNCTUATION.fullmatch(m[0]):
            reach = m.end()
    return [(a, b) for a, b in out]


def span_features(span: str, before: str, after: str) -> list[str]:
    """What the model sees of a whole candidate span and its two neighbours."""
    digits = _digits(span)
    shape = re.sub(r"[A-Za-z]+", "a", re.sub(r"[0-9]+", "9", span))
    parts = [len(p) for p in re.findall(r"[0-9]+", span)]
    octets = len(parts) == 4 and all(int(p) <= 255 for p in re.findall(r"[0-9]{1,3}", span))
    return [
        "shape " + shape[:40],
        "parts " + " ".join(map(str, parts[:8])),
        f"digits {min(len(digits), 24)}",
        f"card {12 <= len(digits) <= 19 and luhn(digits)} {len(digits) == sum(c not in ' -' for c in span)}",
        f"octets {octets} {span.count('.')}",
        f"at {span.count('@')} {'.' in span.partition('@')[2]}",
        f"whole {not before[-1:].isalnum()} {not after[:1].isalnum()}",
        f"borders {span[:1] if not span[:1].isalnum() else 'a'}{span[-1:] if not span[-1:].isalnum() else 'a'}",
        "letters " + str(any(c.isalpha() for c in span)),
    ]


class SpanModel:
    """Semi-Markov CRF: a weight for each (kind, feature) and (kind, next kind).

    Pieces outside entities score 0, so an entity is taken where its weights
    add up to more than that.
    """

    def __init__(self, features: dict[str, int], weights: np.ndarray, follows: np.ndarray):
        self.features, self.weights, self.follows = features, weights, follows

    def segments(self, text: str, start: int, end: int) -> tuple[list[int], list[tuple[int, int, list[int]]]]:
        """Piece borders of a stretch and its candidate spans (first piece, piece after, features)."""
        borders = [m.start() for m in _PIECE.finditer(text, start, end)] + [end]
        return borders, self.candidates(text, borders, 0, len(borders) - 1)

    def candidates(self, text: str, borders: list[int], begin: int, stop: int) -> list[tuple[int, int, list[int]]]:
        """The candidate spans whose first piece is one of ``begin`` to ``stop`` - 1."""
        out = []
        for i in range(begin, stop):
            if text[borders[i]].isspace():
                continue
            for j in range(i + 1, min(i + LONGEST, len(borders) - 1) + 1):
                span = text[borders[i] : borders[j]]
                if len(span) >= 7 and not span[-1].isspace() and _MARK.search(span):
                    seen = span_features(span, text[max(0, borders[i] - 1) : borders[i]], text[borders[j] : borders[j] + 1])
                    out.append((i, j, [self.features.get(f, 0) for f in seen]))
        return out

    def scores(self, segments: list) -> np.ndarray:
        if not segments:
            return np.zeros((0, len(KINDS)))
        return self.weights[:, np.array([s[2] for s in segments])].sum(-1).T

    def decode(self, text: str, start: int, end: int) -> list[tuple[int, int, int]]:
        """Best joint choice of spans in a stretch. States: the kind of the last entity, or none yet."""
        borders, none = [m.start() for m in _PIECE.finditer(text, start, end)] + [end], len(KINDS)
        last = len(borders) - 1
        best = np.full((len(borders), none + 1), -np.inf)
        best[0, none] = 0
        back: dict[tuple[int, int], tuple[int, int]] = {}
        by_end: dict[int, list[tuple[int, np.ndarray]]] = {}  # spans may end in a later block
        for begin in range(0, last, BLOCK):
            stop = min(begin + BLOCK, last)
            segments = self.candidates(text, borders, begin, stop)
            for (i, j, _), scores in zip(segments, self.scores(segments)):
                by_end.setdefault(j, []).append((i, scores))
            for j in range(begin + 1, stop + 1):
                best[j] = best[j - 1]
                for i, scores in by_end.pop(j, ()):
                    ways = best[i][:, None] + self.follows
                    came = ways.argmax(0)
                    for kind in range(none):
                        score = ways[came[kind], kind] + scores[kind]
                        if score > best[j, kind]:
                            best[j, kind] = score
                            back[j, kind] = (i, int(came[kind]))
        out, j, state = [], last, int(best[-1].argmax())
        while j > 0 and state != none:
            if (j, state) in back:
                i, came = back[j, state]
                out.append((borders[i], borders[j], state))
                j, state = i, came
            else:
                j -= 1
        return out[::-1]

    def gradient(self, n: int, segments: list, gold: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray, float]:
        """Expected minus true counts of (segment, kind) and (kind, next kind); minus the log-likelihood.

        ``gold`` has (segment, kind) of the true spans in order.
        """
        scores, none = self.scores(segments), len(KINDS)
        forward = np.full((n, none + 1), -np.inf)
        backward = np.full((n, none + 1), -np.inf)
        forward[0, none] = 0
        backward[-1] = 0
        by_end: dict[int, list[int]] = {}
        by_start: dict[int, list[int]] = {}
        for k, (i, j, _) in enumerate(segments):
            by_end.setdefault(j, []).append(k)
            by_start.setdefault(i, []).append(k)
        for j in range(1, n):
            forward[j] = forward[j - 1]
            for k in by_end.get(j, ()):
                came = np.logaddexp.reduce(forward[segments[k][0]][:, None] + self.follows, axis=0)
                forward[j, :none] = np.logaddexp(forward[j, :none], came + scores[k])
        for i in range(n - 2, -1, -1):
            backward[i] = backward[i + 1]
            for k in by_start.get(i, ()):
                ways = self.follows + scores[k] + backward[segments[k][1], :none]
                backward[i] = np.logaddexp(backward[i], np.logaddexp.reduce(ways, axis=1))
        total = np.logaddexp.reduce(forward[-1])
        spans, steps = np.zeros_like(scores), np.zeros_like(self.follows)
        for k, (i, j, _) in enumerate(segments):
            p = np.exp(forward[i][:, None] + self.follows + scores[k] + backward[j, :none] - total)
            steps += p
            spans[k] = p.sum(0)
        loss, last = total, none
        for k, kind in gold:
            loss -= scores[k, kind] + self.follows[last, kind]
            spans[k, kind] -= 1
            steps[last, kind] -= 1
            last = kind
        return spans, steps, loss


def other_spellings(text: str, start: int, end: int, kind: int) -> list[str]:
    """Other ways people write an entity, for training."""
    digits, span = _digits(text[start:end]), text[start:end]
    if kind == 2 and len(digits) == 16:
        fours = [digits[i : i + 4] for i in range(0, 16, 4)]
        return [".".join(fours), "/".join(fours)]
    if kind == 3 and len(digits) >= 10:
        a, b, c = digits[-10:-7], digits[-7:-4], digits[-4:]
        return [f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"{a} - {b} - {c}"]
    if kind == 1:
        return [span.replace(".", "-")]
    return []


def fit_span_model(texts: list[str], rounds: int = 12) -> SpanModel:
    """Train on the stretches of some texts, with the strict patterns' finds as truth."""
    lines: list[tuple[str, list[tuple[int, int, int]]]] = []
    for text in texts:
        strict = strict_spans(text)
        for a, b in stretches(text):
            inside = [s for s in strict if a <= s[0] and s[1] <= b]
            if b - a <= 200 and all(x[1] <= y[0] for x, y in zip(inside, inside[1:])):
                lines.append((text[max(0, a - 1) : b + 1], [(s - max(0, a - 1), e - max(0, a - 1), k) for s, e, k in inside]))
                for s, e, k in inside[:1]:
                    lines += [(f" {v} ", [(1, 1 + len(v), k)]) for v in other_spellings(text, s, e, k)]
    model = SpanModel({"": 0}, np.zeros((len(KINDS), 1)), np.zeros((len(KINDS) + 1, len(KINDS))))
    seen: dict[str, int] = {}
    for text, _ in lines:
        for a, b in stretches(text):
            collect = SpanModel(_Numbering(seen), model.weights, model.follows)
            collect.segments(text, a, b)
    model = SpanModel(seen, np.zeros((len(KINDS), len(seen) + 1)), model.follows)
    cases = []
    for text, gold in lines:
        for a, b in stretches(text):
            borders, segments = model.segments(text, a, b)
            place = {(borders[i], borders[j]): k for k, (i, j, _) in enumerate(segments)}
            true = [(place[s, e], k) for s, e, k in gold if (s, e) in place]
            if segments:
                cases.append((len(borders), segments, true))
    squares, order = np.full_like(model.weights, 1e-6), np.random.default_rng(7)
    for _ in range(rounds):
        for c in order.permutation(len(cases)):
            n, segments, true = cases[c]
            spans, steps, _ = model.gradient(n, segments, true)
            step = np.zeros_like(model.weights)
            columns = np.array([s[2] for s in segments])
            for kind in range(len(KINDS)):
                np.add.at(step[kind], columns, np.repeat(spans[:, kind : kind + 1], columns.shape[1], 1))
            step += 1e-4 * model.weights
            step[:, 0] = 0
            squares += step * step
            model.weights -= 0.3 * step / np.sqrt(squares)
            model.follows -= 0.02 * steps
    return model


class _Numbering(dict):
    """Numbers features from 1 as they are asked for."""

    def __init__(self, seen: dict[str, int]):
        self.seen = seen

    def get(self, feature: str, default: int = 0) -> int:
        return self.seen.setdefault(feature, len(self.seen) + 1)


def find_spans(text: str, model: SpanModel | None) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Strict spans, and those with the model's further ones that overlap none of them."""
    strict = strict_spans(text)
    spans = list(strict)
    if model:
        taken: list[list[int]] = []  # what the strict spans cover, overlaps merged
        for start, end, _ in strict:
            if taken and start < taken[-1][1]:
                taken[-1][1] = max(taken[-1][1], end)
            else:
                taken.append([start, end])
        starts = [t[0] for t in taken]
        for a, b in stretches(text):
            inside = taken[bisect_left(starts, a) : bisect_left(starts, b)]
            borders = [a, *(x for t in inside for x in t), b]
            if not any(_MARK.search(text, i, j) for i, j in zip(borders[::2], borders[1::2])):
                continue  # no room for a span beside the strict ones
            for span in model.decode(text, a, b):
                before = bisect_left(starts, span[1]) - 1  # the last one that starts before this span ends
                if before < 0 or taken[before][1] <= span[0]:
                    spans.append(span)
    return strict, sorted(spans, key=_place)


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, e, k in spans)


def find_personal_data(docs: DataFrame, text: str = "text", key: str = "doc_id", sample_rows: int = 300) -> DataFrame:
    """Add counts of strict matches per kind, their digest, and all spans.

    n_email, n_ip, n_card, n_phone and base_sha256 come from the strict
    patterns; ``spans`` (kind:start:end in code points) also has what the
    model adds. The model is trained on the ``sample_rows`` texts with digits
    that come first in a hash order of their keys. Null and empty texts have
    no spans. Rows are judged one by one; columns with the names of added ones
    are replaced.
    """
    marked = docs.where(F.col(text).rlike("[0-9@]") & (F.length(text) < 20_000)).select(F.xxhash64(F.col(key), F.lit(5)).alias("draw"), F.col(text).alias("text"))
    # The draw's end comes first, so tasks send numbers and only the sample's texts.
    last = marked.select("draw").orderBy("draw").limit(sample_rows).agg(F.max("draw")).first()[0]
    drawn = marked.where(F.col("draw") <= last).orderBy("draw", "text").limit(sample_rows).collect() if last is not None else []
    model = fit_span_model([r["text"] for r in drawn]) if drawn else None
    fields = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"

    def compute(texts: pa.Array) -> list[pa.Array]:
        data, at = text_bytes(texts)
        marks = np.flatnonzero((data >= 48) & (data <= 57) | (data == 64))
        some = np.searchsorted(marks, at[1:]) > np.searchsorted(marks, at[:-1])
        counts = np.zeros((len(KINDS), len(texts)), np.int64)
        digests, spans = [hashlib.sha256(b"").hexdigest()] * len(texts), [""] * len(texts)
        for i in np.flatnonzero(some).tolist():
            strict, everything = find_spans(texts[i].as_py(), model)
            for _, _, kind in strict:
                counts[kind, i] += 1
            digests[i], spans[i] = hashlib.sha256(written(strict).encode()).hexdigest(), written(everything)
        return [*map(pa.array, counts), pa.array(digests, pa.string()), pa.array(spans, pa.string())]

    return add_columns(docs, text, fields, compute)
