"""License notices in texts, measured by patience alignment with templates.

Alignment anchors on words that occur once in both the passage and the template, keeps the
longest run of anchors in the same order, and treats the gaps between them alike. Coverage
is the share of the template's words that align. Only passages that can reach the wanted
coverage are aligned: those must hold one of the template's key words, as the template has
fewer words without them than the coverage asks for. Short notices differ in few words, so
those that name the license must align too, without other words between them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchlens.functions.shipping import ship_with_udfs

ship_with_udfs(__name__)

# Public license notices, as they stand in files and on pages.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0",
    "CC-BY-NC-SA-4.0": "Licensed under CC BY-NC-SA 4.0",
    "CC-BY-NC-ND-4.0": "Licensed under CC BY-NC-ND 4.0",
    "CC0-1.0": "Licensed under CC0 1.0 Universal",
    "BSD": "Released under the BSD License",
    "BSD-2-Clause": "Released under the BSD 2-Clause License",
    "BSD-3-Clause": "Released under the BSD 3-Clause License",
    "ISC": "Released under the ISC License",
    "MPL-2.0": "Licensed under the Mozilla Public License, Version 2.0",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3",
    "MIT text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions"),
    "Apache-2.0 text": (
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on "
        "an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the "
        "specific language governing permissions and limitations under the License"),
    "GPL text": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later "
        "version"),
    "LGPL text": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any "
        "later version"),
    "AGPL text": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version"),
    "MPL-2.0 text": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at"),
    "BSD-2-Clause text": (_BSD := (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution.")),
    "BSD-3-Clause text": _BSD + (
        " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission."),
    "ISC text": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies"),
    "CC0 text": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    "GPL-2.0 terms": "under the terms of the GNU General Public License version 2",
    "GPL-3.0 terms": "under the terms of the GNU General Public License version 3",
    "GPL-2.0 short": "Licensed under the GNU GPL v2",
    "GPL-3.0 short": "Licensed under the GNU GPL v3",
    "LGPL-3.0 short": "Licensed under the GNU LGPL v3",
    "AGPL-3.0 short": "Licensed under the GNU AGPL v3",
    "CC-BY-4.0 name": "Creative Commons Attribution 4.0 International License",
    "CC-BY-SA-4.0 name": "Creative Commons Attribution-ShareAlike 4.0 International License",
    "CC-BY-ND-4.0 name": "Creative Commons Attribution-NoDerivatives 4.0 International License",
    "CC-BY-NC-4.0 name": "Creative Commons Attribution-NonCommercial 4.0 International License",
    "CC-BY-NC-SA-4.0 name": "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    "CC-BY-NC-ND-4.0 name": "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
}
# The words of a notice that name its license: family and version.
NAMING = {
    "Apache-2.0": "apache 2.0", "MIT": "mit", "BSD": "bsd", "BSD-2-Clause": "bsd 2", "BSD-3-Clause": "bsd 3", "ISC": "isc",
    "MPL-2.0": "mozilla public 2.0", "GPL-2.0": "gnu general public 2", "GPL-3.0": "gnu general public 3",
    "LGPL-2.1": "lesser general public 2.1", "LGPL-3.0": "lesser general public 3", "AGPL-3.0": "affero general public 3",
    "CC-BY-4.0": "cc by 4.0", "CC-BY-SA-4.0": "cc by sa 4.0", "CC-BY-ND-4.0": "cc by nd 4.0", "CC-BY-NC-4.0": "cc by nc 4.0",
    "CC-BY-NC-SA-4.0": "cc by nc sa 4.0", "CC-BY-NC-ND-4.0": "cc by nc nd 4.0", "CC0-1.0": "cc0",
    "GPL text": "gnu general public", "LGPL text": "lesser general public", "AGPL text": "affero general public",
    "GPL-2.0 terms": "gnu general public 2", "GPL-3.0 terms": "gnu general public 3",
    "GPL-2.0 short": "gpl v2", "GPL-3.0 short": "gpl v3", "LGPL-3.0 short": "lgpl v3", "AGPL-3.0 short": "agpl v3",
    "CC-BY-4.0 name": "attribution 4.0", "CC-BY-SA-4.0 name": "attribution sharealike 4.0",
    "CC-BY-ND-4.0 name": "attribution noderivatives 4.0", "CC-BY-NC-4.0 name": "attribution noncommercial 4.0",
    "CC-BY-NC-SA-4.0 name": "attribution noncommercial sharealike 4.0",
    "CC-BY-NC-ND-4.0 name": "attribution noncommercial noderivatives 4.0",
}
# Source files name their license by its identifier in a tag.
for _id in ("Apache-2.0", "MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "MPL-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0",
            "AGPL-3.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC0-1.0"):
    NOTICES[f"{_id} tag"] = f"SPDX-License-Identifier: {_id}"
    NAMING[f"{_id} tag"] = _id.lower().replace("-", " ")
_WORD = re.compile(r"\w+(?:\.\w+)*")


def _in_order(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of ``pairs``, sorted by their first part, whose second parts rise."""
    tails, ends, before = [], [], [None] * len(pairs)
    for i, (_, b) in enumerate(pairs):
        at = bisect_left(tails, b)
        tails[at:at + 1] = [b]
        ends[at:at + 1] = [i]
        before[i] = ends[at - 1] if at else None
    run, i = [], ends[-1] if ends else None
    while i is not None:
        run.append(pairs[i])
        i = before[i]
    return run[::-1]


def patience(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """The aligned positions of ``text`` and ``template``, in order."""
    aligned, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and text[a] == template[b]:
            aligned.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == template[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            aligned.append((a_end, b_end))
        once = Counter(text[a:a_end])
        where = {w: j for j, w in enumerate(template[b:b_end], b)}
        seen = Counter(template[b:b_end])
        anchors = _in_order([(i, where[w]) for i, w in enumerate(text[a:a_end], a) if once[w] == 1 and seen[w] == 1])
        edges = [(a - 1, b - 1), *anchors, (a_end, b_end)]
        aligned += anchors
        if anchors:
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:]) if k > i + 1 and m > j + 1]
    return sorted(aligned)


class LicenseScanner:
    """Finds the notices of ``templates`` that a text covers to ``least`` or more."""

    def __init__(self, templates: dict[str, str], least: float):
        self.least = least
        self.templates = {name: _WORD.findall(text.lower()) for name, text in templates.items()}
        # Places of the naming words, for the notices known here.
        self.naming = {name: [self.templates[name].index(w) for w in NAMING[name].split()]
                       for name, text in templates.items() if name in NAMING and text == NOTICES[name]}
        self.keys: dict[str, list[str]] = {}
        for name, words in self.templates.items():
            if name in self.naming:  # no notice does without its first naming word
                self.keys.setdefault(words[self.naming[name][0]], []).append(name)
                continue
            # Longest words first, until those left over are too few to reach the coverage.
            counts, left = Counter(words), len(words)
            for word in sorted(counts, key=lambda w: (-len(w), w)):
                if left < least * len(words):
                    break
                self.keys.setdefault(word, []).append(name)
                left -= counts[word]

    def _named(self, name: str, aligned: list[tuple[int, int]]) -> bool:
        """Whether the naming words align, with only words of the template between them."""
        places = self.naming.get(name)
        if not places:
            return True
        where = {b: a for a, b in aligned}
        if not all(b in where for b in places):
            return False
        first, last = where[places[0]], where[places[-1]]
        return sum(first <= a <= last for a, _ in aligned) == last - first + 1

    def scan(self, text: str) -> list[tuple[str, float, int, int]]:
        """(name, coverage, start, end) of each notice in ``text``, in code points.

        Of overlapping notices the one with more aligned words stays.
        """
        lowered = text.lower()
        if len(lowered) != len(text):  # a few letters grow in lower case; keep the positions
            lowered = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        words = _WORD.findall(lowered)
        hits: dict[str, list[int]] = {}
        for i, word in enumerate(words):
            if word in self.keys:
                for name in self.keys[word]:
                    hits.setdefault(name, []).append(i)
        found = []
        for name, places in hits.items():
            template = self.templates[name]
            reach, done = len(template) + len(template) // 4, 0
            for place in places:
                # A passage starts at the first key word that no notice covers yet.
                if place < done:
                    continue
                # A named notice is first sought close around its name, as another one may stand before it.
                close = [self.naming[name][0] + 1] if name in self.naming else []
                for back in (*close, reach):
                    start = max(done, place - back)
                    aligned = patience(words[start:place + reach], template)
                    if len(aligned) >= self.least * len(template) and self._named(name, aligned):
                        found.append((len(aligned), name, start + aligned[0][0], start + aligned[-1][0] + 1))
                        done = start + aligned[-1][0] + 1
                        break
        if not found:
            return []
        spans = [m.span() for m in _WORD.finditer(lowered)]
        kept: list[tuple[int, str, int, int]] = []
        for n, name, start, end in sorted(found, key=lambda f: (-f[0], -f[0] / len(self.templates[f[1]]), f[2], f[1])):
            if all(end <= k[2] or start >= k[3] for k in kept):
                kept.append((n, name, start, end))
        return [(name, n / len(self.templates[name]), spans[start][0], spans[end - 1][1])
                for n, name, start, end in sorted(kept, key=lambda k: k[2])]


def scan_licenses(docs: DataFrame, templates: dict[str, str] = NOTICES, least: float = 0.8) -> DataFrame:
    """``docs`` with ``licenses``, an array of (name, coverage, start, end), in place of the text.

    One row for each input row; a null text has no licenses. An input column of the
    result's name is replaced.
    """
    @F.pandas_udf("array<struct<name:string,coverage:double,start:int,end:int>>")
    def licenses(texts: pd.Series) -> pd.Series:
        scanner = LicenseScanner(templates, least)
        return pd.Series([[dict(zip(("name", "coverage", "start", "end"), f)) for f in scanner.scan(t or "")] for t in texts])

    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("text", "licenses")]
    return docs.select(*kept, licenses("text").alias("licenses"))
