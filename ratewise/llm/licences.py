"""Licence notices and texts in documents, by the Dice coefficient over word bigrams.

Each template is compared with every stretch of the document that has as many
words, and with every sentence, every line and the whole text. With ``a`` and
``b`` distinct bigrams, ``c`` of them shared, Dice is ``2 c / (a + b)``. It
cannot reach ``t`` unless ``c`` is at least ``b t / (2 - t)``, so a template of
which the document has fewer bigrams is not compared.
"""

from __future__ import annotations

import re
from importlib import resources
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame

from ratewise.llm.texts import alphanumeric_words, with_text_columns

LEAST_DICE = 0.8

_GNU_HEADER = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by "
               "the Free Software Foundation; either version {} of the License, or (at your option) any later version.")

# Common notices and file headers, by SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License"],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3",
                "Licensed under the GNU General Public License, version 3",
                _GNU_HEADER.format("program", "General Public License", "3")],
    "GPL-2.0": ["This program is licensed under the GNU General Public License, version 2",
                "Licensed under the GNU General Public License, version 2",
                _GNU_HEADER.format("program", "General Public License", "2")],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3",
                 _GNU_HEADER.format("library", "Lesser General Public License", "3")],
    "LGPL-2.1": ["Licensed under the GNU Lesser General Public License, version 2.1",
                 _GNU_HEADER.format("library", "Lesser General Public License", "2.1")],
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License, version 3",
                 _GNU_HEADER.format("program", "Affero General Public License", "3")],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0"],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related rights to this work"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
}

_SENTENCE_END = re.compile(rb"[.!?](?=\s)|\n")


def known_templates() -> dict[str, list[str]]:
    """``NOTICES`` and the full licence texts that come with the package."""
    found = {name: list(texts) for name, texts in NOTICES.items()}
    for file in resources.files("ratewise.llm").joinpath("licence_texts").iterdir():
        if file.name.endswith(".txt"):
            found.setdefault(file.name[:-4], []).append(file.read_text(encoding="utf-8"))
    return found


def _units(text: bytes) -> set[tuple[int, int]]:
    """First and last word (exclusive) of each sentence, each line and the whole text."""
    found, at = set(), 0
    for line in text.split(b"\n"):
        start = at
        for sentence in _SENTENCE_END.split(line):
            end = at + len(alphanumeric_words(sentence))
            found.add((at, end))
            at = end
        found.add((start, at))
    return found | {(0, at)}


class NoticeFinder:
    """Finds the templates in a text; repeated bigrams do not count twice.

    Where templates of several licences match the same words, as those of two
    versions do, the most similar one counts.
    """

    def __init__(self, templates: dict[str, str | list[str]], least: float):
        self.least = least
        split = [(name, alphanumeric_words(text.encode())) for name, texts in templates.items()
                 for text in ([texts] if isinstance(texts, str) else texts)]
        split = [(name, words) for name, words in split if len(words) > 1]
        self.names = [name for name, _ in split]
        self.lengths = [len(words) - 1 for _, words in split]
        # Words and bigrams are numbered from 1; 0 is any that no template has.
        self.words = {w: i for i, w in enumerate(sorted({w for _, words in split for w in words}), 1)}
        pairs = {p: i for i, p in enumerate(sorted({p for _, words in split for p in zip(words, words[1:])}), 1)}
        self.numbers = np.zeros((len(self.words) + 1) ** 2, dtype=np.int32)
        for (a, b), i in pairs.items():
            self.numbers[self.words[a] * (len(self.words) + 1) + self.words[b]] = i
        self.held = np.zeros((len(pairs) + 1, len(split)), dtype=bool)
        for t, (_, words) in enumerate(split):
            self.held[[pairs[p] for p in zip(words, words[1:])], t] = True
        self.sizes = self.held.sum(axis=0)

    def find(self, text: bytes) -> dict[str, float]:
        words = alphanumeric_words(text)
        if len(words) < 2:
            return {}
        ids = np.fromiter(map(self.words.get, words, repeat(0)), dtype=np.int64, count=len(words))
        known = self.numbers[ids[:-1] * (len(self.words) + 1) + ids[1:]]
        shared = self.held[np.unique(known)].sum(axis=0)
        likely = np.flatnonzero(shared * (2 - self.least) >= self.sizes * self.least - 1e-9)
        return self._compare(text, words, known, likely.tolist()) if len(likely) else {}

    def _compare(self, text: bytes, words: list[bytes], known: np.ndarray, likely: list[int]) -> dict[str, float]:
        seen: dict[tuple[bytes, bytes], int] = {}
        own = np.array([seen.setdefault(p, len(seen)) for p in zip(words, words[1:])])
        order = np.argsort(own, kind="stable")
        again = own[order[1:]] == own[order[:-1]]
        after = np.zeros(len(own), dtype=np.int64)  # the place behind the bigram's last occurrence
        after[order[1:][again]] = order[:-1][again] + 1
        places = np.arange(len(own))
        units = [(a, b - 1) for a, b in _units(text) if b - a > 1]
        hits: list[tuple[float, int, int, str]] = []
        for t in likely:
            length, size, held = self.lengths[t], int(self.sizes[t]), self.held[known, t]
            first = np.maximum(after, places - length + 1)

            def distinct(chosen: np.ndarray) -> np.ndarray:
                """Distinct bigrams among ``chosen`` in the stretch from each place on."""
                steps = np.bincount(first[chosen], minlength=len(own) + 1) - np.bincount(places[chosen] + 1, minlength=len(own) + 1)
                return np.cumsum(steps)[:max(1, len(own) - length + 1)]

            dice = 2 * distinct(held) / (distinct(places >= 0) + size)
            hits += [(float(dice[s]), s, min(s + length, len(own)), self.names[t]) for s in np.flatnonzero(dice >= self.least).tolist()]
            before = np.concatenate([[0], np.cumsum(held)])
            for a, b in units:
                if (before[b] - before[a]) * (2 - self.least) >= size * self.least - 1e-9:
                    among = 2 * len(np.unique(own[a:b][held[a:b]])) / (len(np.unique(own[a:b])) + size)
                    if among >= self.least:
                        hits.append((among, a, b, self.names[t]))
        highest = np.zeros(len(own))
        for dice, a, b, _ in hits:
            np.maximum(highest[a:b], dice, out=highest[a:b])
        best: dict[str, float] = {}
        for dice, a, b, name in hits:
            if dice >= highest[(a + b) // 2]:
                best[name] = max(dice, best.get(name, 0.0))
        return best


def find_licences(docs: DataFrame, notices: dict[str, str | list[str]] | None = None, text: str = "text",
                  least: float = LEAST_DICE) -> DataFrame:
    """``docs`` plus ``licences``, those with a notice or their full text in each text, and the Dice coefficient.

    ``notices`` holds one or more templates per licence (default: ``known_templates``).
    Licences are in alphabetical order. Null and empty texts have none.
    """
    def setup():
        finder = NoticeFinder(known_templates() if notices is None else notices, least)
        return lambda texts: [[[{"licence": n, "dice": d} for n, d in sorted(finder.find(t).items())] if t else [] for t in texts]]

    return with_text_columns(docs, text, "licences array<struct<licence: string, dice: double>>", setup)
