import random
import re
from collections import Counter

import pytest

from ticklake.llm import source_divergence as sd


def plain_audit(rows, min_docs=3, top=200):
    """Every share and divergence in Python's whole numbers, term by term."""
    terms_of = lambda t: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
    rows = [tuple(x or "" for x in r) for r in rows]
    out = []
    for lang in {r[0] for r in rows}:
        here = [(s, terms_of(t)) for l, s, t in rows if l == lang]
        docs = Counter(t for _, terms in here for t in set(terms))
        kept = sorted(t for t, n in docs.items() if n >= min_docs)

        def shares(counts):
            size = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // (size + len(kept)) for t in kept}

        counts = {s: Counter(t for s2, terms in here if s2 == s for t in terms) for s in {s for s, _ in here}}
        p, q = {s: shares(c) for s, c in counts.items()}, shares(sum(counts.values(), Counter()))
        for s in counts:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode()) for o in counts if o != s]
            terms = [(-((p[s][t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if counts[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(found)]
    return sorted(out)


@pytest.mark.parametrize("held", [1 << 18, 40])
def test_audit_equals_plain_python(spark, monkeypatch, held):
    monkeypatch.setattr(sd, "_TERMS_HELD", held)
    rng = random.Random(2)
    words = ["Über", "straße", "über", "日本", "a", "B", "b2b", "x-y", "it's", *(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))]
    rows = [
        (rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", "s10", None]), " ".join(rng.choices(words[rng.randrange(30) :], k=rng.randrange(40))))
        for _ in range(150)
    ]
    rows += [("en", "s1", "w" * 50_000), ("en", "silent", None), ("en", "numbers", "1 2 3"), ("fr", "alone", "un deux"), ("it", "a", ""), ("it", "b", None), ("en", "s2", "same text")] + [("en", "s2", "same text")] * 9
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, source string, text string, term int, count int")
    assert sorted(map(tuple, sd.audit_sources(docs, top_terms=12).collect())) == plain_audit(rows, top=12)


def test_empty_table(spark):
    assert sd.audit_sources(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
