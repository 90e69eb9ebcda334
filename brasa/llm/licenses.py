"""License notices in texts, by MinHash bands over overlapping windows and exact containment.

Templates of similar length share a window size. Windows leave room for a notice with a few
added words, and start so often that every notice lies whole in one. Its shingles are then at
least a seventh of the window's, so one of the ``BANDS`` one-hash bands agrees with a probability
over 0.9999. Templates found that way are verified: the share of the template's shingles that
the window holds must reach ``CONTAINED``, and the phrases in square brackets, which tell
licenses and versions apart, must stand there word for word.

Words are compared in lower case without punctuation around them; those without letters or
digits, such as comment marks, are passed over. SPDX tags are read as they are, whatever license
they name. Null and empty texts have no notices; repeated rows give repeated results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from brasa.llm.toxicity import trimmed
from brasa.llm.words import LOWER, Words, blocks, find_words, gram_codes, row_bytes, span_codes

SHINGLE = 2
BANDS = 64
CONTAINED = 0.75

#: Names that follow "licensed under the", by license identifier.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0", "Apache-2.0"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL 2.0", "MPL-2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v. 2.0", "Eclipse Public License v2.0", "Eclipse Public License, Version 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "BSD-2-Clause": ["BSD 2-Clause", "BSD-2-Clause", "2-Clause BSD", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "BSD-3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License"],
    "ISC": ["ISC License", "ISC"],
    "CC0-1.0": ["CC0 1.0", "CC0-1.0", "Creative Commons Zero v1.0"],
}
for _id, _name, _short, _versions in [
    ("GPL", "GNU General Public License", "GPL", ("2", "3")),
    ("LGPL", "GNU Lesser General Public License", "LGPL", ("2.1", "3")),
    ("AGPL", "GNU Affero General Public License", "AGPL", ("3",)),
]:
    for _v in _versions:
        _full = _v if "." in _v else f"{_v}.0"
        _forms = [f"{_name}{_between}{_number}" for _between in (", version ", " v") for _number in dict.fromkeys([_v, _full])]
        NAMES[f"{_id}-{_full}"] = [*_forms, *(f"{_short}{_between}{_v}" for _between in ("v", " v", " version ")), f"{_short}-{_full}"]
for _id, _name in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    NAMES[f"CC-{_id}-4.0"] = [f"CC {_id} 4.0", f"CC-{_id}-4.0", f"Creative Commons {_name} 4.0"]

_HEADER = "is free software: you can redistribute it and/or modify it under [the terms of the {}] as published by the Free Software Foundation, either [version {} of the License], or (at your option) any later version."

#: Notices by license identifier. Those of "BSD" alone leave open which of its forms follows.
TEMPLATES = [
    ("LicenseRef-All-Rights-Reserved", "[All rights reserved]."),
    *((name, f"Licensed under the [{form}]") for name, forms in NAMES.items() for form in forms if " " in form),
    *((name, f"[under {forms[0]}]") for name, forms in NAMES.items()),
    *((name, f"[{verb} under {the}{form}]") for name, forms in NAMES.items() for form in forms if " " not in form for verb in ("Licensed", "Released", "Distributed") for the in ("", "the ")),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and [this permission notice appear in all copies]."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-2-Clause", "this list of conditions and the following disclaimer in the documentation and/or other materials provided [with the distribution. THIS SOFTWARE IS PROVIDED] BY"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to [endorse or promote products derived from this software] without specific prior written permission."),
    ("GPL-2.0", "This program " + _HEADER.format("GNU General Public License", "2")),
    ("GPL-3.0", "This program " + _HEADER.format("GNU General Public License", "3")),
    ("LGPL-2.1", "This library " + _HEADER.format("GNU Lesser General Public License", "2.1")),
    ("LGPL-3.0", "This library " + _HEADER.format("GNU Lesser General Public License", "3")),
    ("AGPL-3.0", "This program " + _HEADER.format("GNU Affero General Public License", "3")),
    ("GPL-2.0", "[GNU General Public License Version 2, June 1991]"),
    ("GPL-3.0", "[GNU General Public License Version 3, 29 June 2007]"),
    ("LGPL-2.1", "[GNU Lesser General Public License Version 2.1, February 1999]"),
    ("LGPL-3.0", "[GNU Lesser General Public License Version 3, 29 June 2007]"),
    ("AGPL-3.0", "[GNU Affero General Public License Version 3, 19 November 2007]"),
    ("Apache-2.0", "[Apache License Version 2.0, January 2004]"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]."),
    ("CC0-1.0", "To the extent possible under law, the author has [waived all copyright and related or neighboring rights] to this work."),
    ("Unlicense", "This is [free and unencumbered software] released into the public domain."),
]

_FACTORS = np.random.default_rng(9).integers(1, 2**63, BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MARKS = np.uint64((1 << 18) - 1)
_TAG = b"spdx-license-identifier:"
_EXPRESSION = re.compile(r"\s*(\(*[\w.+-]+\)*(?:\s+(?:and|or|with)\s+\(*[\w.+-]+\)*)*)", re.IGNORECASE)


def word_codes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word with letters or digits, and the place of that word."""
    data, start, end = trimmed(words)
    place = np.flatnonzero(end > start)
    return span_codes(data, start[place], end[place]), place


def text_codes(text: str) -> np.ndarray:
    return word_codes(find_words(*row_bytes(pa.array([text]))))[0]


def tagged(words: Words) -> Iterator[tuple[int, str, int]]:
    """(row, license, word of the tag) for each license that an SPDX tag names."""
    lower, at = LOWER[words.data].tobytes(), -1
    while (at := lower.find(_TAG, at + 1)) >= 0:
        row = int(np.searchsorted(words.bounds, at, "right")) - 1
        begin, end = at + len(_TAG), int(words.bounds[row + 1])
        line = words.data[begin : min(end, begin + 1000)].tobytes().decode("utf-8", "replace").lstrip(" \t")
        found = _EXPRESSION.match(line.splitlines()[0]) if line else None
        word = int(np.searchsorted(words.start, at, "right")) - 1 - int(words.first[row])
        for name in re.findall(r"[\w.+-]+", re.sub(r"(?i)\swith\s+\S+|\b(?:and|or)\s", " ", found[1])) if found else ():
            name = re.sub(r"(?i)(-only|-or-later|\+)?\.?$", "", name, count=1)
            if name and name.upper() not in ("NONE", "NOASSERTION"):
                yield row, _KNOWN.get(name.lower(), name), word


_KNOWN = {name.lower(): name for name, _ in TEMPLATES}


class Templates:
    """Templates by window size, with their minimum hashes."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.names = [name for name, _ in templates]
        self.codes = [np.unique(gram_codes(text_codes(text), SHINGLE)) for _, text in templates]
        phrases = [[text_codes(phrase) for phrase in re.findall(r"\[(.*?)\]", text)] for _, text in templates]
        self.phrases = [[(len(codes), gram_codes(codes, len(codes))[0]) for codes in own] for own in phrases]
        self.marked = marked = [np.unique(np.concatenate([gram_codes(codes, SHINGLE) for codes in own])) if own else self.codes[at] for at, own in enumerate(phrases)]
        self.needed = np.array([len(codes) if own else CONTAINED * len(codes) for codes, own in zip(marked, phrases, strict=True)])
        self.least = np.array([[(c * f).min() for f in _FACTORS] for c in self.codes])
        groups: dict[int, list[int]] = {}
        for at, codes in enumerate(self.codes):
            groups.setdefault(1 << (len(codes) + max(4, len(codes) // 4) - 1).bit_length(), []).append(at)
        self.groups = {size // 2: np.array(own) for size, own in sorted(groups.items())}
        self.marks = {part: np.zeros(int(_MARKS) + 1, bool) for part in self.groups}
        for part, own in self.groups.items():
            self.marks[part][np.concatenate([marked[at] for at in own]) & _MARKS] = True

    def candidates(self, codes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(template, first shingle, shingles) of windows that agree in a band; those with too few shingles of the phrases can't hold one."""
        low = (codes & _MARKS).astype(np.int64)
        for part, own in self.groups.items():
            marked = self.marks[part][low]
            sizes = [len(self.marked[at]) for at in own]
            there = np.isin(np.concatenate([self.marked[at] for at in own]), codes[marked])
            own = own[np.add.reduceat(there.astype(np.int64), np.cumsum([0, *sizes[:-1]])) >= self.needed[own]]
            if not len(own):
                continue
            known = np.concatenate([[0], np.cumsum(marked)])
            begin = np.arange(0, len(codes), part)
            count = known[np.minimum(begin + 3 * part, len(codes))] - known[begin]
            full = count >= self.needed[own].min()
            begin, enough = begin[full], count[full][:, None] >= self.needed[own]
            inside = codes[np.minimum(begin + np.arange(3 * part)[:, None], len(codes) - 1)]
            near = np.zeros(enough.shape, bool)
            for band, factor in enumerate(_FACTORS):
                near |= (inside * factor).min(0)[:, None] == self.least[own, band]
            for at, which in zip(*np.nonzero(near & enough), strict=True):
                yield int(own[which]), int(begin[at]), 3 * part

    def find(self, words: Words) -> list[tuple[int, str, int, float]]:
        """(row, license, first word of the window, containment): the best window per row and license."""
        codes, place = word_codes(words)
        found = {(row, name): (word, 1.0) for row, name, word in tagged(words)}
        shingles, rows = gram_codes(codes, SHINGLE), words.row[place]
        for template, start, size in self.candidates(shingles) if len(shingles) else ():
            stop = min(start + size + SHINGLE - 1, len(codes))
            borders = [start, *(np.flatnonzero(np.diff(rows[start:stop])) + start + 1).tolist(), stop]
            for begin, end in zip(borders, borders[1:]):
                held = float(np.isin(self.codes[template], shingles[begin : max(begin, end - SHINGLE + 1)]).mean())
                row = int(rows[begin])
                key = (row, self.names[template])
                if held >= CONTAINED and held > found.get(key, (0, 0.0))[1] and all(code in gram_codes(codes[begin:end], many) for many, code in self.phrases[template]):
                    found[key] = (int(place[begin] - words.first[row]), held)
        return [(*key, *value) for key, value in found.items() if key[1] != "BSD" or not {(key[0], "BSD-2-Clause"), (key[0], "BSD-3-Clause")} & found.keys()]


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None, text: str = "text") -> DataFrame:
    """A row for each license found in a text: doc_id, license, first_word of the window and containment."""
    known = docs.sparkSession.sparkContext.broadcast(Templates(templates or TEMPLATES))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, _, words in blocks(batch.column(1)):
                row, name, first, held = zip(*found, strict=True) if (found := known.value.find(words)) else ((),) * 4
                ids = batch.column(0).take(pa.array([at + r for r in row], pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, pa.array(name, pa.string()), pa.array(first, pa.int64()), pa.array(held, pa.float64())], names=["doc_id", "license", "first_word", "containment"])

    return docs.select("doc_id", text).mapInArrow(find, "doc_id long, license string, first_word long, containment double")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License notices of every document."""
    return find_licenses(spark.read.parquet(f"{root}/documents.parquet"))
