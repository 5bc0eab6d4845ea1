"""License notices in texts, matched against templates with optional and replaceable wording.

A template is a line of words with two kinds of markup: ``<<words>>`` may be
left out, and ``{{least-most}}`` stands for that many words of any wording.
Each template becomes an automaton over word hashes. It accepts a stretch of
text only when all mandatory words stand there, in order and unbroken.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stancekit.llm.rows import add_columns
from stancekit.llm.tokens import LETTERS, HashTable, word_hash, word_runs

#: Short phrases that always count, by label.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
_UNDER = "under <<the terms of>> <<a>> <<the>>"
_TAG = "spdx license identifier"
#: Full and short notices, by label.
TEMPLATES = {
    "apache-2.0": (
        f"{_UNDER} apache <<software>> <<license>> <<version>> 2 <<0>>",
        f"{_UNDER} apache <<software>> <<license>> v2 <<0>>",
        f"{_TAG} apache 2 0",
    ),
    "bsd": (
        "redistribution and use in source and binary forms with or without modification are permitted",
        f"{_UNDER} <<new>> <<modified>> <<simplified>> <<2 clause>> <<3 clause>> bsd <<2 clause>> <<3 clause>> <<style>> license",
        "governed by <<a>> <<the>> bsd <<style>> license",
        f"{_TAG} bsd",
    ),
    "cc-by-4.0": (
        f"{_UNDER} <<creative commons>> cc by 4 0 <<international>> <<license>>",
        f"{_UNDER} creative commons attribution 4 0 <<international>> <<license>>",
        f"{_TAG} cc by 4 0",
    ),
    "cc-by-nc-4.0": (
        f"{_UNDER} <<creative commons>> cc by nc 4 0 <<international>> <<license>>",
        f"{_UNDER} creative commons attribution noncommercial 4 0 <<international>> <<license>>",
        f"{_UNDER} creative commons attribution non commercial 4 0 <<international>> <<license>>",
        f"{_TAG} cc by nc 4 0",
    ),
    "copyright": "copyright <<c>> {{1-8}} all rights reserved",
    "gpl-3.0": (
        f"{_UNDER} <<gnu>> general public license <<gpl>> <<version>> 3 <<0>>",
        f"{_UNDER} <<gnu>> general public license <<gpl>> v3 <<0>>",
        f"{_UNDER} <<gnu>> general public license as published by the free software foundation <<either>> version 3",
        f"{_UNDER} <<gnu>> gpl <<version>> 3 <<0>>",
        f"{_UNDER} <<gnu>> gpl v3 <<0>>",
        f"{_UNDER} <<gnu>> gplv3",
        f"{_TAG} gpl 3 0",
    ),
    "mit": (
        "permission is hereby granted free of charge to any person obtaining a copy of this <<software>> {{0-12}} to deal in the software without restriction",
        f"{_UNDER} mit license",
        f"{_UNDER} mit licence",
        f"{_UNDER} mit {{{{1-5}}}} licenses",
        "mit licensed",
        f"{_TAG} mit",
    ),
}


@dataclass
class Automaton:
    """States 0..n-1; state n-1 accepts. A word leads on by ``words``, any word by ``any_word``; ``skips`` take none."""

    label: str
    words: list[dict[int, int]]
    any_word: list[int | None]
    skips: list[set[int]]
    mandatory: set[int]  # states that a mandatory word leads out of

    def closure(self, states: set[int]) -> set[int]:
        todo, found = list(states), set(states)
        while todo:
            for s in self.skips[todo.pop()] - found:
                found.add(s)
                todo.append(s)
        return found

    def first_words(self) -> set[int]:
        return {w for s in self.closure({0}) for w in self.words[s]}

    def run(self, words: Sequence[int]) -> tuple[int, float]:
        """Words of the longest accepted stretch from the first word (0: none), and the share of mandatory wording met."""
        states, accepted, met = self.closure({0}), 0, 0
        for n, word in enumerate(words, 1):
            moved = {self.words[s][word] for s in states if word in self.words[s]}
            moved |= {self.any_word[s] for s in states if self.any_word[s] is not None}
            if not moved:
                break
            states = self.closure(moved)
            met = max(met, sum(s < max(states) for s in self.mandatory))
            if len(self.words) - 1 in states:
                accepted = n
        return accepted, 1.0 if accepted else met / len(self.mandatory)


def compile_template(label: str, template: str) -> Automaton:
    """The automaton of a template; optional regions may hold further markup."""
    words: list[dict[int, int]] = [{}]
    any_word: list[int | None] = [None]
    skips: list[set[int]] = [set()]
    mandatory, opened = set(), []

    def state() -> int:
        words.append({})
        any_word.append(None)
        skips.append(set())
        return len(words) - 1

    for part in re.findall(r"<<|>>|\{\{\d+-\d+\}\}|[^\s<>{}]+", template):
        here = len(words) - 1
        if part == "<<":
            opened.append(here)
        elif part == ">>":
            skips[opened.pop()].add(here)
        elif part.startswith("{{"):
            least, most = map(int, part[2:-2].split("-"))
            spots = [here] + [state() for _ in range(most)]
            for a, b in zip(spots, spots[1:]):
                any_word[a] = b
            for s in spots[least:-1]:
                skips[s].add(spots[-1])
        else:
            words[here][word_hash(part)] = state()
            if not opened:
                mandatory.add(here)
    return Automaton(label, words, any_word, skips, mandatory)


def scan_licenses(docs: DataFrame, text: str = "text", phrases: dict[str, str] = PHRASES, templates: dict[str, str | tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """Add n_words, n_base, first_word, last_word, base_labels, labels and score.

    n_base counts the places of the plain ``phrases``; first_word and
    last_word are the smallest and largest word number at which one starts,
    null without any. ``labels`` also has the matching templates, of which a
    label may have several. ``score`` is
    1 with a match, else the largest share of a template's mandatory words met
    before the texts parted. Null, empty and wordless texts have no labels and
    score 0. Rows are scanned one by one; columns with the names of added ones
    are replaced.
    """
    machines = [compile_template(k, v) for k, v in phrases.items()] + [compile_template(k, t) for k, v in templates.items() for t in ([v] if isinstance(v, str) else v)]
    reach = max((len(m.words) - 1 for m in machines), default=0)  # no template takes more words than it has states to enter
    starts = HashTable(sorted({w for m in machines for w in m.first_words()}))
    by_word: dict[int, list[int]] = {}
    for k, m in enumerate(machines):
        for w in m.first_words():
            by_word.setdefault(w, []).append(k)
    fields = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"

    def compute(texts: pa.Array) -> list[pa.Array]:
        n = len(texts)
        n_words, places = np.zeros(n, np.int64), [[] for _ in range(n)]
        base, more, score = [set() for _ in range(n)], [set() for _ in range(n)], np.zeros(n)
        for i, j, words in word_runs(texts, LETTERS):
            n_words[i:j] = words.counts()
            at, _ = starts.find(words.hash)
            which = np.searchsorted(words.first, at, side="right") - 1
            for a, t in zip(at.tolist(), which.tolist()):
                stretch = memoryview(words.hash[a : min(a + reach, words.first[t + 1])])  # read only as far as a template follows
                for k in by_word[stretch[0]]:
                    length, share = machines[k].run(stretch)
                    score[i + t] = max(score[i + t], share)
                    if length and k < len(phrases):
                        base[i + t].add(machines[k].label)
                        places[i + t].append(a - int(words.first[t]))
                    elif length:
                        more[i + t].add(machines[k].label)
        joined = lambda labels: pa.array([",".join(sorted(x)) for x in labels], pa.string())
        return [
            pa.array(n_words), pa.array([len(p) for p in places], pa.int64()),
            pa.array([min(p, default=None) for p in places], pa.int64()), pa.array([max(p, default=None) for p in places], pa.int64()),
            joined(base), joined([a | b for a, b in zip(base, more)]), pa.array(score),
        ]

    return add_columns(docs, text, fields, compute)
