"""Finding licence notices in texts by patience alignment.

Words that occur once in both a notice and a passage anchor the alignment; the longest
chain of anchors in the same order stays.  The gaps between them are aligned in the
same way, where further words have become unique.  The share of the notice's words that
end up aligned is its coverage.  Around a notice that is found, the licence's full text
is aligned in the same way, which tells a whole licence from a mere mention.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.license_texts import FULL_TEXTS

#: Usual wordings of licence notices, by SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License", "other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY"],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Licensed under the BSD 3-Clause License",
        "may be used to endorse or promote products derived from this software without specific prior written permission",
    ],
    "CC0-1.0": ["Licensed under CC0 1.0", "This work is dedicated to the public domain under CC0 1.0", "Creative Commons CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"],
    "ISC": ["Released under the ISC License", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "MIT": ["Released under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}
for _short, _long in {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    NOTICES[f"CC-{_short}-4.0"] = [f"Licensed under CC {_short} 4.0", f"This work is licensed under a Creative Commons {_long} 4.0 International License"]
for _short, _long, _version in (
    ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"),
):
    NOTICES[_short] = [
        f"This work is licensed under the GNU {_long} Public License, version {_version}",
        f"under the terms of the GNU {_long} Public License as published by the Free Software Foundation, either version {_version} of the License",
        f"under the terms of the GNU {_long} Public License version {_version} as published by the Free Software Foundation",
    ]
#: Words that tell related licences apart: a passage has the same of them as the notice, in the same order.
TELLING = frozenset(
    b"1 2 3 4 5 sa nc nd sharealike noncommercial noderivatives noderivs lesser library affero gnu apache mozilla bsd mit isc cc0".split()
)
_WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of letters and digits, in lower case."""
    return (text or "").lower().encode("utf-8", "replace").translate(_WORD_BYTES).split()


def _longest_rising(values: Sequence[int]) -> list[int]:
    """Places of a longest rising subsequence of ``values``, by patience sorting."""
    tops: list[int] = []
    top_places: list[int] = []
    below = []
    for place, value in enumerate(values):
        pile = bisect_left(tops, value)
        below.append(top_places[pile - 1] if pile else None)
        tops[pile : pile + 1], top_places[pile : pile + 1] = [value], [place]
    chain, place = [], top_places[-1] if top_places else None
    while place is not None:
        chain.append(place)
        place = below[place]
    return chain[::-1]


def align(text: Sequence, notice: Sequence) -> list[tuple[int, int]]:
    """Pairs of places of equal words, rising on both sides."""
    pairs, gaps = [], [(0, len(text), 0, len(notice))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == notice[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == notice[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        here, there = Counter(text[a:b]), Counter(notice[c:d])
        place = {word: a + i for i, word in enumerate(text[a:b]) if here[word] == 1}
        anchors = [(place[word], c + j) for j, word in enumerate(notice[c:d]) if there[word] == 1 and word in place]
        anchors = [anchors[k] for k in _longest_rising([i for i, _ in anchors])]
        if anchors:
            pairs += anchors
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:]) if i + 1 < k and j + 1 < m]
    return sorted(pairs)


def find_notices(words: Sequence[bytes], notices: list[tuple[str, list[bytes]]], least: float) -> list[tuple[str, float, int, int, int]]:
    """(name, coverage, first word, end, words aligned) of the best passage for each notice covered to ``least``.

    Only passages with the notice's own ``TELLING`` words count.
    """
    present = TELLING.intersection(words)
    notices = [(name, notice) for name, notice in notices if present.issuperset(TELLING.intersection(notice))]
    if not notices:
        return []
    known = {word: i for i, word in enumerate(sorted({w for _, notice in notices for w in notice}))}
    ids = np.fromiter(map(known.get, words, repeat(-1)), np.int64, len(words))
    found = []
    for name, notice in notices:
        telling = [w for w in notice if w in TELLING]
        of_notice = np.zeros(len(known) + 1, bool)
        of_notice[[known[w] for w in notice]] = True
        span, need = 2 * len(notice), least * len(notice)
        count = np.concatenate([[0], np.cumsum(of_notice[ids])])
        ends = np.minimum(np.arange(len(words)) + span, len(words))
        # a passage starts with a word of the notice and has enough of them close by
        starts = np.flatnonzero(of_notice[ids] & (count[ends] - count[:-1] >= need))
        best, seen = (0.0, 0, 0, 0), set()
        for at in starts.tolist():
            passage = ids[at : at + span].tobytes()
            if passage in seen:
                continue
            seen.add(passage)
            pairs = align(words[at : at + span], notice)
            share = len(pairs) / len(notice)
            if share <= best[0]:
                continue
            first, end = at + pairs[0][0], at + pairs[-1][0] + 1
            if [w for w in words[first:end] if w in TELLING] == telling:
                best = (share, first, end, len(pairs))
                if share == 1:
                    break
        if best[0] >= least:
            found.append((name, *best))
    return found


def full_coverage(words: Sequence[bytes], first: int, end: int, full: Sequence[bytes]) -> float:
    """The share of a licence's ``full`` text that stands around its notice at ``first`` to ``end``.

    The notice's place in the full text says how far to look on both sides; a quarter
    more is allowed for words put in.
    """
    pairs = align(full, words[first:end])
    before = pairs[0][0] if pairs else 0
    after = len(full) - pairs[-1][0] if pairs else len(full)
    start = max(0, first - before - before // 4)
    return len(align(words[start : end + after + after // 4], full)) / len(full)


def _without_shared_wording(found: list[tuple]) -> list[tuple]:
    """``found`` without BSD-3-Clause where only its opening, which BSD-2-Clause has too, speaks for it."""
    names = [f[0] for f in found]
    shared = "BSD-2-Clause" in names and names.count("BSD-3-Clause") == 1
    return [f for f in found if not (shared and f[0] == "BSD-3-Clause")]


def scan_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices: dict[str, list[str]] = NOTICES, least: float = 0.8,
    full_texts: dict[str, str] = FULL_TEXTS,
) -> DataFrame:
    """One row per row of ``docs``: (id, license, coverage, first_word, end_word, licenses, text_coverage).

    ``license`` is the notice with the highest coverage of ``least`` or more, the longer
    one in a tie, then the first by name; it and its place are null where there is none.
    ``licenses`` lists all names found.  ``text_coverage`` is the share of the licence's full
    text that stands around its notices, null if ``full_texts`` has none.  A passage may hold other words between those of
    the notice, up to as many again, but none of ``TELLING``.  Null and empty texts have no notice.  Repeated rows
    each keep their row; other columns are ignored; an empty table gives an empty table.
    """
    listed = [(name, words_of(text)) for name, texts in sorted(notices.items()) for text in texts]
    whole = {name: words_of(text) for name, text in full_texts.items()}

    @F.pandas_udf("license string, coverage double, first_word long, end_word long, licenses array<string>, text_coverage double")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = words_of(text)
            found = _without_shared_wording(find_notices(words, listed, least))
            name, share, first, end, _ = max(found, key=lambda f: (f[1], f[4]), default=(None,) * 5)
            complete = max((full_coverage(words, *f[2:4], whole[name]) for f in found if f[0] == name and name in whole), default=None)
            rows.append((name, share, first, end, sorted({f[0] for f in found}), complete))
        out = pd.DataFrame(rows, columns=["license", "coverage", "first_word", "end_word", "licenses", "text_coverage"])
        return out.astype({"first_word": "Int64", "end_word": "Int64", "coverage": "float64", "text_coverage": "float64"})

    found = docs.select(F.col(id_col).alias("id"), scan(F.col(text_col).cast("string")).alias("found"))
    return found.select("id", "found.*")
