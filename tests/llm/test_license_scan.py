import random

from pyspark.sql import functions as F

from ticklake.llm.license_scan import NOTICES, _longest_rising, align, scan_licenses, words_of
from ticklake.llm.license_texts import FULL_TEXTS


def test_longest_rising_equals_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        values = rng.sample(range(20), rng.randrange(9))
        chain = _longest_rising(values)
        assert chain == sorted(chain) and [values[i] for i in chain] == sorted(values[i] for i in chain)
        longest = [1] * len(values)
        for i in range(len(values)):
            longest[i] = 1 + max((longest[j] for j in range(i) if values[j] < values[i]), default=0)
        assert len(chain) == max(longest, default=0)


def test_gaps_are_aligned_after_the_anchors():
    notice = "the a the b the c".split()
    text = "the a x the b the y c".split()
    assert [(text[i], notice[j]) for i, j in align(text, notice)] == [(w, w) for w in notice]
    assert align("b a".split(), "a b".split()) in ([(0, 1)], [(1, 0)])
    assert align([], notice) == align(text, []) == []


def test_notices_are_found_once_per_text(spark):
    apache, mit = NOTICES["Apache-2.0"][0], NOTICES["MIT"][1]
    cases = [
        (f"Some words. {apache.upper()}.\nMore the of and.", "Apache-2.0", 1.0),
        (f"{apache} " * 400, "Apache-2.0", 1.0),
        (mit.replace("free of charge", "without charge").replace("software", "nice software"), "MIT", None),
        (" ".join(sorted(mit.split())), None, None),
        ("the under version of the license " * 20_000, None, None),
        ("Licensed under the", None, None), (None, None, None), ("", None, None),
    ]
    docs = spark.createDataFrame([(i, t, "l") for i, (t, _, _) in enumerate(cases)], "doc_id long, text string, license string")
    got = {r["id"]: r for r in scan_licenses(docs).collect()}
    for i, (text, name, share) in enumerate(cases):
        assert got[i]["license"] == name, (text or "")[:60]
        assert share is None or got[i]["coverage"] == share
        assert got[i]["licenses"] == ([name] if name else [])
    assert (got[0]["first_word"], got[0]["end_word"]) == (2, 10)
    assert scan_licenses(docs.where(F.lit(False))).count() == 0


def test_every_notice_is_its_own_best_match(spark):
    texts = [(0, text, name) for name, wordings in NOTICES.items() for text in wordings]
    docs = spark.createDataFrame(texts, "n int, text string, doc_id string")
    assert all(r["id"] == r["license"] for r in scan_licenses(docs).collect())


def test_related_licences_are_told_apart(spark):
    gnu = "you can redistribute it under the terms of the GNU {} Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version"
    bsd = (
        NOTICES["BSD-3-Clause"][0] + ": 1. Redistributions of source code must retain the above copyright notice. 2. Redistributions in binary form must reproduce"
        " the above copyright notice in the documentation and/or other materials provided with the distribution. {}THIS SOFTWARE IS PROVIDED BY THE AUTHOR"
    )
    third = "3. Neither the name of the author nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission. "
    cases = {
        gnu.format("General", 2): "GPL-2.0", gnu.format("General", 3): "GPL-3.0", gnu.format("Lesser General", "2.1"): "LGPL-2.1",
        gnu.format("Lesser General", 3): "LGPL-3.0", gnu.format("Affero General", 3): "AGPL-3.0",
        "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0", "Licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0", "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0", "Licensed under CC0 1.0": "CC0-1.0", "Released under the ISC License": "ISC",
        "Released under the Apache License": None, "Licensed under the Apache License, Version 1.1": None,
        bsd.format(""): "BSD-2-Clause", bsd.format(third): "BSD-3-Clause",
    }
    docs = spark.createDataFrame([(text, f"Some words. {text} More words.") for text in cases], "doc_id string, text string")
    got = {r["id"]: (r["license"], r["licenses"]) for r in scan_licenses(docs).collect()}
    assert got == {text: (name, [name] if name else []) for text, name in cases.items()}


def _edited(words, rng, share):
    """``words`` with some left out, replaced or followed by another."""
    out = []
    for word in words:
        edit = rng.choice([[], [b"other"], [word, b"more"]])
        out += edit if rng.random() < share else [word]
    return out


def _longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        last = row
        row = [0]
        for j, y in enumerate(b):
            row.append(last[j] + 1 if x == y else max(last[j + 1], row[j]))
    return row[-1]


def test_alignment_of_edited_licences_is_close_to_the_longest():
    rng = random.Random(4)
    for text in FULL_TEXTS.values():
        words = words_of(text)
        for share in (0, 0.05, 0.15):
            edited = _edited(words, rng, share)
            pairs = align(edited, words)
            assert all(edited[i] == words[j] for i, j in pairs)
            assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))
            longest = _longest_common(edited, words)
            assert 0.97 * longest <= len(pairs) <= longest


def test_full_texts_are_told_from_mentions(spark):
    prose = "some words of the text and more of it " * 60
    half = {name: text[: len(text) // 2] for name, text in FULL_TEXTS.items()}
    rows = [(name, "full", f"{prose}{text}{prose}") for name, text in FULL_TEXTS.items()]
    rows += [(name, "twice", f"{text}{text}") for name, text in FULL_TEXTS.items()]
    rows += [(name, "edited", text.replace("COPYRIGHT HOLDER", "AUTHOR").replace("copyright holder", "author")) for name, text in FULL_TEXTS.items()]
    rows += [("MIT", "half", half["MIT"]), ("ISC", "half", half["ISC"]), ("MIT", "mention", "Released under the MIT License. " + prose)]
    rows += [("Apache-2.0", "unknown", NOTICES["Apache-2.0"][0])]
    docs = spark.createDataFrame([(f"{name} {kind}", text) for name, kind, text in rows], "doc_id string, text string")
    for r in scan_licenses(docs).collect():
        name, kind = r["id"].split()
        assert r["license"] == name and r["licenses"] == [name], r["id"]
        low, high = {"full": (1, 1), "twice": (1, 1), "edited": (0.95, 1), "half": (0.4, 0.6), "mention": (0, 0.2)}.get(kind, (None, None))
        assert r["text_coverage"] is None if low is None else low <= r["text_coverage"] <= high, r
