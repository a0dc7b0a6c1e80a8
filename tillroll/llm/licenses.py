"""License scans: find license texts and notices, also reworded or cut short.

License texts are cut into pieces of some forty words; a notice is one piece.
An inverted index of word trigrams, for notices of single words, picks
candidates: a piece and where it would start. A banded alignment then finds
how much of the piece is there, and the pieces of a license that follow one
another make one find, measured against the whole text.
"""

from __future__ import annotations

import re
from importlib import resources

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.texts import map_texts

_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as "
        "published by the Free Software Foundation, either version {} of the License, or (at your option) any later version")
#: Standard notices that name a license, by SPDX name and form.
NOTICES = {
    "MIT notice": "Released under the MIT License",
    "MIT notice, licensed": "Licensed under the MIT License",
    "BSD notice": "Released under the BSD License",
    "BSD-3-Clause notice": "Licensed under the BSD 3-Clause License",
    "BSD-2-Clause notice": "Licensed under the BSD 2-Clause License",
    "ISC notice": "Released under the ISC License",
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0",
    "MPL-2.0 notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "GPL-2.0 notice": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-3.0 notice": "This work is licensed under the GNU Lesser General Public License, version 3",
    "AGPL-3.0 notice": "This work is licensed under the GNU Affero General Public License, version 3",
    "GPL-2.0-or-later": _GNU.format("General Public License", "2"),
    "GPL-3.0-or-later": _GNU.format("General Public License", "3"),
    "LGPL-2.1-or-later": _GNU.format("Lesser General Public License", "2.1"),
    "LGPL-3.0-or-later": _GNU.format("Lesser General Public License", "3"),
    "AGPL-3.0-or-later": _GNU.format("Affero General Public License", "3"),
    "CC-BY-4.0 notice": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0 notice": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-SA-4.0 long notice": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
}


def license_texts() -> dict[str, str]:
    """The whole license texts that come with this package, by SPDX name."""
    files = (resources.files("tillroll.llm") / "license_texts").iterdir()
    return {f.name.removesuffix(".txt"): re.sub(r"^\W+|\W+$", "", f.read_text(encoding="utf-8"))
            for f in sorted(files, key=lambda f: f.name)}


TEMPLATES = license_texts() | NOTICES
GRAM = 3
#: Words in a piece of a license text, about.
PIECE = 40
#: Templates of fewer words are found by single words.
SHORT = 20
#: Words that the text may have more or fewer than the template at any point of a piece.
BAND = 8
#: A find has this share of a whole template, or of one piece if the text is cut short.
MIN_COVERAGE = 0.8
#: Share of a piece that counts towards the coverage of a longer find.
MIN_PIECE = 0.6

_WORD = re.compile(r"\w+")


class LicenseIndex:
    """Inverted index from words and trigrams to the templates' pieces and places."""

    def __init__(self, templates: dict[str, str]):
        self.names = list(templates)
        words = [_WORD.findall(text.lower()) for text in templates.values()]
        common: dict[str, int] = {}
        for w in (w for some in words for w in set(some)):
            common[w] = common.get(w, 0) + 1
        self.codes = {w: i + 1 for i, w in enumerate(sorted(common))}
        self.sizes = [len(some) for some in words]
        #: Template, place of the piece's first word in it, codes of its words.
        self.pieces: list[tuple[int, int, list[int]]] = []
        self.places: dict[int, list[tuple[int, int]]] = {}
        for t, some in enumerate(words):
            codes = [self.codes[w] for w in some]
            cuts = np.linspace(0, len(codes), max(round(len(codes) / PIECE), 1) + 1).astype(int).tolist()
            for first, end in zip(cuts, cuts[1:]):
                piece, part = len(self.pieces), codes[first:end]
                self.pieces.append((t, first, part))
                if len(codes) < SHORT:
                    # A find lacks fewer words than these, so it has one of them.
                    lacking = int(len(part) * (1 - MIN_COVERAGE) + 1e-9)
                    rare = sorted(range(len(part)), key=lambda i: (some[i].isdigit(), common[some[i]], -len(some[i])))
                    for place in rare[:lacking + 1]:
                        self.places.setdefault(part[place], []).append((piece, place))
                else:
                    for place, gram in enumerate(self.grams(np.array(part, dtype=np.int64)).tolist()):
                        self.places.setdefault(gram, []).append((piece, place))
        self.known = np.array(sorted(self.places), dtype=np.int64)

    def grams(self, codes: np.ndarray) -> np.ndarray:
        """One number per trigram, beyond those of words; trigrams with a word of no template give less than zero."""
        n = max(len(codes) - GRAM + 1, 0)
        found, missing = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=bool)
        for k in range(GRAM):
            found = found * (len(self.codes) + 1) + codes[k:k + n]
            missing |= codes[k:k + n] == 0
        return np.where(missing, -1, found)

    def find_pieces(self, codes: np.ndarray) -> dict[int, list[tuple[int, int, int, float, int]]]:
        """Per template (first word, last word, place in the template, share, words) of the pieces in a text."""
        starts: dict[int, list[int]] = {}
        for keys in (codes, self.grams(codes)):
            at = np.flatnonzero(keys > 0)
            near = np.minimum(np.searchsorted(self.known, keys[at]), len(self.known) - 1)
            for hit in at[self.known[near] == keys[at]].tolist():
                for piece, place in self.places[int(keys[hit])]:
                    starts.setdefault(piece, []).append(hit - place)
        found: dict[int, list[tuple[int, int, int, float, int]]] = {}
        for piece, places in starts.items():
            template, offset, words = self.pieces[piece]
            places.sort()
            done, tried = -BAND, None
            for start, following in zip(places, [*places[1:], None]):
                # Of a piece's trigrams, several are left at the least coverage.
                alone = self.sizes[template] >= SHORT and (following is None or following - start > BAND)
                if start < done or start == tried or alone:
                    continue
                tried = start
                share, first, last = align(words, codes, start)
                if share >= (MIN_COVERAGE if len(words) == self.sizes[template] else MIN_PIECE):
                    done = last + 1
                    found.setdefault(template, []).append((first, last, offset, share, round(share * len(words))))
        return found

    def find(self, text: str) -> list[tuple[str, float, int, int]]:
        """(license, coverage, start, end) of every find, in code points, in text order.

        Where finds overlap, the one with the most words times coverage stays.
        """
        lowered = text.lower()
        codes = np.fromiter((self.codes.get(w, 0) for w in _WORD.findall(lowered)), np.int64)
        finds = []
        for template, pieces in self.find_pieces(codes).items():
            for run in follow(pieces, self.sizes[template]):
                count = sum(piece[4] for piece in run)
                coverage = count / self.sizes[template]
                if coverage >= MIN_COVERAGE or max(piece[3] for piece in run) >= MIN_COVERAGE:
                    finds.append((count, coverage, run[0][0], max(piece[1] for piece in run), self.names[template]))
        if not finds:
            return []
        marks = list(_WORD.finditer(text))
        if len(marks) != len(codes):  # a letter whose lower case is longer
            marks = list(_WORD.finditer(lowered))
        kept: list[tuple[int, float, int, int, str]] = []
        for find in sorted(finds, key=lambda f: (-f[0] * f[1], f[2], f[4])):
            if all(find[3] < other[2] or other[3] < find[2] for other in kept):
                kept.append(find)
        return [(name, coverage, marks[first].start(), marks[last].end())
                for _, coverage, first, last, name in sorted(kept, key=lambda f: f[2])]


def follow(pieces: list[tuple[int, int, int, float, int]], size: int) -> list[list[tuple[int, int, int, float, int]]]:
    """Pieces of a template of ``size`` words, put together where they follow one another as in the template.

    Each piece goes into one run; runs with the most words come first.
    """
    runs, left = [], sorted(pieces)
    best: list[tuple[int, int]] = []
    for i, piece in enumerate(left):
        options = [(0, -1)]
        for k in range(i - 1, -1, -1):
            before = left[k]
            if piece[0] - before[0] > size + 2 * PIECE:
                break
            if before[0] < piece[0] and before[2] < piece[2] and piece[0] - before[1] <= piece[2] - before[2] + PIECE:
                options.append((best[k][0], k))
        words, k = max(options)
        best.append((words + piece[4], k))
    used: set[int] = set()
    for i in sorted(range(len(left)), key=lambda i: -best[i][0]):
        run = []
        while i >= 0 and i not in used:
            used.add(i)
            run.append(left[i])
            i = best[i][1]
        if run:
            runs.append(run[::-1])
    return runs


def align(template: list[int], codes: np.ndarray, start: int, band: int = BAND) -> tuple[float, int, int]:
    """Share of the template's words found in order near ``start``, first and last word matched.

    Only cells within ``band`` words of the diagonal are filled.
    """
    width = 2 * band + 1
    # best[k]: words matched, minus the first one's place for the shortest span, and that place.
    best = [(0, 0, -1, -1)] * width
    for i, word in enumerate(template):
        row: list[tuple[int, int, int, int]] = []
        for k in range(width):
            at = start + i + k - band
            options = [best[k + 1]] if k + 1 < width else [(0, 0, -1, -1)]
            if row:
                options.append(row[-1])
            if 0 <= at < len(codes) and codes[at] == word:
                count, _, first, _ = best[k]
                first = at if first < 0 else first
                options.append((count + 1, first - at, first, at))
            row.append(max(options))
        best = row
    count, _, first, last = max(best)
    return count / len(template), first, last


def scan_licenses(documents: DataFrame, templates: dict[str, str] | None = None, text: str = "text",
                  keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per notice: ``keep`` columns, license, coverage, start and end.

    Texts without a notice, null and empty ones among them, give no row.
    """
    index = LicenseIndex(TEMPLATES if templates is None else templates)

    def prepare():
        return lambda texts: [([f"{start}|{end}|{share!r}|{name}" for name, share, start, end in index.find(data.decode())],)
                              for data in texts]

    found = map_texts(documents, text, prepare, [("notices", "array<string>")], keep=keep)
    part = F.split("notice", r"\|", 4)
    return found.select(*keep, F.explode("notices").alias("notice")).select(
        *keep, part[3].alias("license"), part[2].cast("double").alias("coverage"),
        part[0].cast("bigint").alias("start"), part[1].cast("bigint").alias("end"))


def run_license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in every document of ``documents``."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
