"""License notices in texts: winnowed fingerprints pick candidates, banded alignment confirms them.

An inverted index holds the hashes of all short word runs of the templates.  Of
a text only the smallest hash of every few runs is looked up, which still
meets every stretch it shares with a template that is a little longer.  The
text around a hit is aligned with the template, word by word, near the hit's
diagonal.  Most words may differ a little, but those that tell licenses apart,
such as a version or "Lesser", must be the template's own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import hash_words, shingles, slices, utf8, word_spans

RUN = 3
WINDOW = 3
BAND = 8
LETTERS_ONLY = bytes(c if chr(c).isalnum() or c >= 128 or c in b"\t\n\x0b\x0c\r" else 32 for c in range(256))

#: Words that tell licenses apart; those in one string mean the same.
TELLING = [
    "apache", "mit", "mozilla", "general", "lesser", "library", "affero", "later", "creative cc", "noncommercial nc commercial", "sharealike sa alike",
    "noderivatives noderivs nd derivatives", "1 v1", "2 v2", "3 v3", "4 v4", "5",
]
NUMBERS = 5  # the last of them

_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
_BSD_TWO = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution."
)
_BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software "
    "without specific prior written permission."
)
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"


def _gnu_notices() -> Iterator[tuple[str, str]]:
    for short, name, versions in (("GPL", "", "1 2 3"), ("LGPL", "Lesser ", "2.1 3"), ("LGPL", "Library ", "2"), ("AGPL", "Affero ", "3")):
        for version in versions.split():
            spdx, title = f"{short}-{version if '.' in version else version + '.0'}", f"GNU {name}General Public License"
            start = f"you can redistribute it and/or modify it under the terms of the {title}"
            for what in ("program", "library"):
                yield f"{spdx}-or-later", (
                    f"This {what} is free software: {start} as published by the Free Software Foundation, either version {version} of the License, "
                    "or (at your option) any later version."
                )
                yield f"{spdx}-only", f"This {what} is free software: {start} version {version} as published by the Free Software Foundation."
            for begin in ("This work is licensed", "Licensed"):
                yield f"{spdx}-only", f"{begin} under the {title}, version {version}."
                yield f"{spdx}-or-later", f"{begin} under the {title}, version {version} or later."


def _creative_commons_notices() -> Iterator[tuple[str, str]]:
    kinds = {"BY": "", "BY-SA": "-ShareAlike", "BY-ND": "-NoDerivatives", "BY-NC": "-NonCommercial", "BY-NC-SA": "-NonCommercial-ShareAlike", "BY-NC-ND": "-NonCommercial-NoDerivatives"}
    for version, area in {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic", "1.0": "Generic"}.items():
        for kind, name in kinds.items():
            yield f"CC-{kind}-{version}", f"Licensed under CC {kind} {version}."
            yield f"CC-{kind}-{version}", f"This work is licensed under a Creative Commons Attribution{name} {version} {area} License."


#: Notices by which common licenses are declared, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. '
        "See the License for the specific language governing permissions and limitations under the License.",
    ),
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    (
        "MIT-0",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so.",
    ),
    ("LicenseRef-BSD", _BSD),  # the line that all BSD licenses begin with
    ("BSD-2-Clause", f"{_BSD} {_BSD_TWO}"),
    ("BSD-3-Clause", f"{_BSD} {_BSD_TWO} {_BSD_NAMES}"),
    (
        "BSD-4-Clause",
        f"{_BSD} {_BSD_TWO} All advertising materials mentioning features or use of this software must display the following acknowledgement: "
        f"This product includes software developed by the organization. {_BSD_NAMES}",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("0BSD", _ISC),
    ("ISC", f"{_ISC}, provided that the above copyright notice and this permission notice appear in all copies."),
    *_gnu_notices(),
    *_creative_commons_notices(),
]


def winnow(hashes: np.ndarray, counts: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest hash in every window of a text; of a shorter text, of its smallest."""
    if not len(hashes):
        return np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(counts)), counts)
    end = np.repeat(np.cumsum(counts), counts)
    best = np.arange(len(hashes))
    for i in range(1, window):
        other = np.minimum(np.arange(len(hashes)) + i, end - 1)
        best = np.where(hashes[other] < hashes[best], other, best)
    begin = np.arange(len(hashes)) - (end - counts[text])
    return np.unique(best[(begin + window <= counts[text]) | (begin == 0)])


def align(template: np.ndarray, text: np.ndarray, shift: int, band: int) -> tuple[int, int, int]:
    """Words of the template found in order in the text, and the first and last such word's position in the text.

    Template word i may only meet text words within ``band`` of i + ``shift``.
    """
    row: dict[int, tuple[int, int, int]] = {}
    for i, word in enumerate(template):
        now: dict[int, tuple[int, int, int]] = {}
        for j in range(max(0, i + shift - band), min(len(text), i + shift + band + 1)):
            best = max(row.get(j, (0, 0, 0)), now.get(j - 1, (0, 0, 0)), key=lambda x: (x[0], x[1]))
            if text[j] == word:
                n, start, _ = row.get(j - 1, (0, 0, 0))
                best = max(best, (n + 1, start if n else j, j), key=lambda x: (x[0], x[1]))
            now[j] = best
        row = now
    return max(row.values(), key=lambda x: (x[0], x[1]), default=(0, 0, 0))


class Templates:
    """License notices as word hashes, with an inverted index of their runs."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.names = [name for name, _ in templates]
        words, counts = hash_words([text.encode().translate(LETTERS_ONLY) for _, text in templates])
        self.words = np.split(words, np.cumsum(counts)[:-1])
        hashed, _, n = shingles(words, counts, RUN)
        self.index: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for i, runs in enumerate(np.split(hashed, np.cumsum(n)[:-1])):
            for at, h in enumerate(runs.tolist()):
                self.index[h].append((i, at))
        self.known = np.array(sorted(self.index), np.uint64)
        alike, sizes = hash_words([group.encode() for group in TELLING])
        self.telling = dict(zip(alike.tolist(), np.repeat(np.arange(len(TELLING)), sizes).tolist()))
        self.marks = [self._marks(t.tolist()) for t in self.words]

    def _marks(self, words: list[int]) -> set[int]:
        return {self.telling[w] for w in words if w in self.telling}

    def _is_own(self, i: int, words: list[int]) -> bool:
        """Whether ``words`` have exactly the telling words of template ``i``; numbers count if it has some."""
        numbers = set(range(len(TELLING) - NUMBERS, len(TELLING)))
        return self._marks(words) - (set() if self.marks[i] & numbers else numbers) == self.marks[i]

    def scan(self, texts: list[bytes], least: float) -> Iterator[tuple[int, str, float, int, int]]:
        """For every notice found: text, license, share of its words found, and the first and last word's position."""
        words, counts = hash_words(texts)
        runs, _, n = shingles(words, counts, RUN)
        picked = winnow(runs, n, WINDOW)
        at = np.minimum(np.searchsorted(self.known, runs[picked]), len(self.known) - 1)
        picked = picked[self.known[at] == runs[picked]]
        owner = np.searchsorted(np.cumsum(n), picked, "right")
        place = picked - (np.cumsum(n) - n)[owner]
        tried: dict[int, set[tuple[int, int]]] = defaultdict(set)
        for text, j, h in zip(owner.tolist(), place.tolist(), runs[picked].tolist()):
            tried[text].update((i, (j - k)) for i, k in self.index[h])
        begin = np.cumsum(counts) - counts
        for text, hits in tried.items():
            own, found = words[begin[text] : begin[text] + counts[text]], []
            for i, shift in sorted(hits):
                template = self.words[i]
                low = max(0, shift - BAND)
                near = own[low : shift + len(template) + BAND + 1].tolist()
                if not self.marks[i] <= self._marks(near):
                    continue
                n_found, first, last = align(template.tolist(), near, shift - low, BAND)
                if n_found >= least * len(template) and self._is_own(i, near[first : last + 1]):
                    found.append((n_found, n_found / len(template), i, first + low, last + low))
            taken: list[tuple[int, int]] = []
            for _, share, i, first, last in sorted(found, key=lambda x: (-x[0], -x[1], x[2:])):
                if all(last < a or first > b for a, b in taken):
                    taken.append((first, last))
                    yield text, self.names[i], share, first, last


def license_notices(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", templates: list[tuple[str, str]] | None = None, least: float = 0.8) -> DataFrame:
    """License notices in all texts: doc_id, license, coverage, start, stop and notice.

    ``coverage`` is the share of a template's words that the text has in order,
    at least ``least``, and all words that tell licenses apart; ``start`` and ``stop`` bound the notice in characters, and
    ``notice`` is its text.  Where templates overlap, the one with the most words
    found counts.  Case, punctuation and white space make no difference.

    A null or empty text has none.  Every row is scanned on its own, rows with
    equal or null ids too.  An empty table gives an empty result.
    """
    notices = Templates(templates or TEMPLATES)
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, 1):
            texts = utf8(b.column(1))
            plain = [t.translate(LETTERS_ONLY) for t in texts]
            owner, found = [], []
            for text, name, share, first, last in notices.scan(plain, least):
                begin, end = word_spans(np.frombuffer(plain[text], np.uint8))
                start, notice = len(texts[text][: begin[first]].decode()), texts[text][begin[first] : end[last]].decode()
                owner.append(text)
                found.append((name, share, start, start + len(notice), notice))
            columns = [pa.array(x, t) for x, t in zip(zip(*found) if found else [[]] * 5, (pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([b.column(0).take(pa.array(owner, pa.int64())), *columns], ["doc_id", "license", "coverage", "start", "stop", "notice"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {kind}, license string, coverage double, start long, stop long, notice string")
