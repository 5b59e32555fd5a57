"""Licence notices in texts, found by patience alignment with known notices.

A notice and a stretch of text are aligned on the words that occur exactly once
in both; the longest run of them in the same order anchors the alignment, and the
gaps between anchors are aligned the same way.  The share of the notice's words
that are aligned is its coverage.  The words that tell licences apart, such as version
numbers and "Lesser", must be the same in both, whatever the coverage.

A stretch is only aligned when enough of its words belong to the notice at all,
which no alignment can exceed, so nothing is missed by skipping the others.

Defined results: null and empty texts hold no notice; each occurrence of a
repeated notice is reported; of notices for the same words only the one with the
most aligned words is.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableload.llm.words import plain_words

_BSD_OPENING = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met"
)
_BSD_TWO = (
    f"{_BSD_OPENING}: Redistributions of source code must retain the above copyright notice, this list of conditions "
    "and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list "
    "of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_ADVERTISING = (
    "All advertising materials mentioning features or use of this software must display the following acknowledgement: "
    "This product includes software developed by"
)
_BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)


def _gnu_notices() -> list[tuple[str, str]]:
    """The usual notices of each GNU licence and version, for that version only and for later ones too."""
    notices = []
    for short, name, version in [
        ("GPL", "General", "2"), ("GPL", "General", "3"), ("LGPL", "Library General", "2"), ("LGPL", "Lesser General", "2.1"),
        ("LGPL", "Lesser General", "3"), ("AGPL", "Affero General", "3"),
    ]:
        spdx = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
        terms = f"you can redistribute it and/or modify it under the terms of the GNU {name} Public License"
        by = "as published by the Free Software Foundation"
        notices += [
            (f"{spdx}-only", f"This work is licensed under the GNU {name} Public License, version {version}."),
            (f"{spdx}-or-later", f"This work is licensed under the GNU {name} Public License, version {version} or later."),
            (
                f"{spdx}-or-later",
                f"This work is licensed under the GNU {name} Public License, version {version} or (at your option) any later version.",
            ),
            (f"{spdx}-only", f"{terms} version {version} {by}"),
            (f"{spdx}-only", f"{terms} {by}, version {version}"),
            (f"{spdx}-only", f"{terms} {by}, version {version} of the License"),
            (
                f"{spdx}-or-later",
                f"This program is free software: {terms} {by}, either version {version} of the License, "
                "or (at your option) any later version.",
            ),
        ]
    return notices


def _creative_commons_notices() -> list[tuple[str, str]]:
    """The short and the long notice of each Creative Commons licence."""
    notices = []
    for short, name in [
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
        ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ]:
        for version in ("3.0", "4.0"):
            notices.append((f"CC-{short}-{version}", f"Licensed under CC {short} {version}."))
            notices.append((f"CC-{short}-{version}", f"Creative Commons {name} {version}"))
    return notices


_TAGGED = (
    "0BSD AGPL-3.0-only AGPL-3.0-or-later Apache-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 CC0-1.0 CC-BY-4.0 CC-BY-SA-4.0 "
    "EPL-1.0 EPL-2.0 GPL-2.0-only GPL-2.0-or-later GPL-3.0-only GPL-3.0-or-later ISC LGPL-2.1-only LGPL-2.1-or-later "
    "LGPL-3.0-only LGPL-3.0-or-later MIT MIT-0 MPL-2.0 Unlicense Zlib"
).split()

#: Notices that licences ask for or that are commonly put into files, and the headings of full texts, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "under the MIT License"),
    ("MIT", "under the terms of the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    *_creative_commons_notices(),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "CC0 1.0 Universal"),
    (
        "CC0-1.0",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "0BSD",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        'granted. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES',
    ),
    (
        "Zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions",
    ),
    (
        "BSL-1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license",
    ),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    *(
        (f"EPL-{version}", f"made available under the terms of the Eclipse Public License {v}{version}")
        for version in ("1.0", "2.0")
        for v in ("", "v")
    ),
    *((name, f"SPDX-License-Identifier: {name}") for name in _TAGGED),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    *((f"EPL-{version}", f"Eclipse Public License - v {version}") for version in ("1.0", "2.0")),
    *_gnu_notices(),
    ("BSD-2-Clause OR BSD-3-Clause", _BSD_OPENING),
    ("BSD-2-Clause", _BSD_TWO),
    ("BSD-3-Clause", f"{_BSD_TWO} {_BSD_NAMES}"),
    ("BSD-4-Clause", f"{_BSD_TWO} {_BSD_ADVERTISING} the organization. {_BSD_NAMES}"),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
]

#: Words that tell licences with otherwise equal notices apart; numbers do too, in notices that have any.
TELLING = frozenset(b"lesser library affero later only nc sa nd noncommercial sharealike noderivatives noderivs endorse advertising".split())

_MATCHES = "array<struct<license:string,coverage:double,first_word:int,last_word:int,words:string>>"


def longest_increasing(values: list[int]) -> list[int]:
    """Positions of a longest increasing subsequence, by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for i, value in enumerate(values):
        k = bisect_left(tops, value)
        before.append(piles[k - 1] if k else -1)
        tops[k : k + 1] = [value]
        piles[k : k + 1] = [i]
    chain = []
    i = piles[-1] if piles else -1
    while i >= 0:
        chain.append(i)
        i = before[i]
    return chain[::-1]


def patience_alignment(text: list, notice: list) -> list[tuple[int, int]]:
    """Pairs (position in text, position in notice) of aligned equal words, in order."""
    aligned = []
    gaps = [(0, len(text), 0, len(notice))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == notice[c]:
            aligned.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == notice[d - 1]:
            b, d = b - 1, d - 1
            aligned.append((b, d))
        if a >= b or c >= d:
            continue
        in_text, in_notice = Counter(text[a:b]), Counter(notice[c:d])
        place = {notice[j]: j for j in range(c, d) if in_notice[notice[j]] == 1}
        unique = [(i, place[text[i]]) for i in range(a, b) if in_text[text[i]] == 1 and text[i] in place]
        anchors = [unique[k] for k in longest_increasing([j for _, j in unique])]
        if anchors:
            aligned.extend(anchors)
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            gaps.extend((i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:]))
    return sorted(aligned)


def telling_words(words: list[bytes], *, numbers: bool) -> list[bytes]:
    """The words that tell licences apart, in order."""
    return [word for word in words if word in TELLING or (numbers and word.removeprefix(b"v").isdigit())]


def notices_in(words: list[bytes], notices: list[tuple[str, list[bytes]]], min_coverage: float) -> list[dict]:
    """Every stretch of ``words`` that covers a notice."""
    known = {word for _, notice in notices for word in notice}
    present = known.intersection(words)
    found = []
    for name, notice in notices:
        vocabulary = set(notice)
        numbers = any(word.removeprefix(b"v").isdigit() for word in notice)
        telling = telling_words(notice, numbers=numbers)
        need = math.ceil(min_coverage * len(notice))
        if sum(word in present for word in notice) < need:
            continue
        width = len(notice) + len(notice) // 8
        sums = np.concatenate([[0], np.cumsum(np.fromiter((w in vocabulary for w in words), bool, len(words)))])
        starts = np.arange(len(words))
        starts = starts[sums[np.minimum(starts + width, len(words))] - sums[starts] >= need]
        step, after = max(1, len(notice) // 16), 0
        for start in starts.tolist():
            if start < after:
                continue
            after = start + step
            aligned = patience_alignment(words[start : start + width], notice)
            if len(aligned) < need:
                continue
            first = start + aligned[0][0]  # once more from the first aligned word, so that the end is not cut off
            again = patience_alignment(words[first : first + width], notice)
            first, aligned = (first, again) if len(again) >= len(aligned) else (start, aligned)
            low, high = first + aligned[0][0], first + aligned[-1][0]
            if telling_words(words[low : high + 1], numbers=numbers) != telling:
                continue
            found.append((len(aligned), name, len(aligned) / len(notice), low, high))
            after = high + 1
    kept: list[dict] = []
    for _, name, coverage, low, high in sorted(found, key=lambda f: (-f[0], f[3], f[1])):
        if all(high < other["first_word"] or low > other["last_word"] for other in kept):
            stretch = b" ".join(words[low : high + 1]).decode("utf-8", "replace")
            kept.append(
                {"license": name, "coverage": coverage, "first_word": low, "last_word": high, "words": stretch}
            )
    return sorted(kept, key=lambda match: match["first_word"])


def license_matches(
    text: str | Column, *, notices: list[tuple[str, str]] = NOTICES, min_coverage: float = 0.9
) -> Column:
    """An array of the licence notices that stand in a text column."""
    known = [(name, plain_words(notice)) for name, notice in notices]
    return F.pandas_udf(
        lambda texts: pd.Series(
            [notices_in(plain_words(t), known, min_coverage) if t else [] for t in texts], dtype=object
        ),
        _MATCHES,
    )(text)


def scan_licenses(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    notices: list[tuple[str, str]] = NOTICES,
    min_coverage: float = 0.9,
) -> DataFrame:
    """One row per notice found in a document: its licence, coverage and place, counted in words from 0."""
    return docs.select(
        F.col(id_col), F.inline(license_matches(text_col, notices=notices, min_coverage=min_coverage))
    )
