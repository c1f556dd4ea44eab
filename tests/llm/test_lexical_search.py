import random
import re
from collections import Counter
from math import floor, log

import pytest

from ticklake.llm import lexical_search as ls


def plain_ranking(docs, items, k):
    terms_of = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counts = [(i, Counter(terms_of(t))) for i, t in docs]
    held = Counter(t for _, c in counts for t in c)
    n, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    out = []
    for item, text in items:
        found = []
        for i, c in counts:
            m = 100 - 50 + (50 * sum(c.values()) * n) // total
            score = sum(
                floor(1000 * log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms_of(text)) if c[t]
            )
            if score > 0 and i is not None:
                found.append((-score, i))
        out += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(found)[:k])]
    return sorted(out, key=repr)


@pytest.mark.parametrize("docs_at_once, terms_at_once", [(8192, 1 << 18), (16, 50)])
def test_ranking_equals_brute_force(spark, monkeypatch, docs_at_once, terms_at_once):
    monkeypatch.setattr(ls, "SEGMENT_DOCS", docs_at_once)
    monkeypatch.setattr(ls, "PASS_TERMS", terms_at_once)
    rng = random.Random(4)
    words = [f"w{i}" for i in range(120)] + ["Über", "日本", "x_1", "A-b"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.randrange(80)))) for i in range(400)]
    docs += [(900, None), (901, ""), (902, "w5 " * 50_000), (None, "w1 w2 w3"), *((1000 - i, "w7 w8 w9") for i in range(40))]
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 40)))) for i in range(30)] + [(50, None), (51, "unseen"), (None, "w9 w8"), (52, "W7 w7")]
    got = ls.rank_documents(
        spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"), k=7,
    )
    assert sorted(map(tuple, got.collect()), key=repr) == plain_ranking(docs, items, 7)


def test_items_that_share_an_id_and_repeated_documents(spark):
    docs = [(1, "apple pear"), (1, "apple pear"), (2, "plum"), (3, "nothing here")]
    items = [(5, "apple"), (5, "plum"), (5, "plum")]
    got = ls.rank_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=repr) == plain_ranking(docs, [(5, "apple plum")], 50)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ls.rank_documents(docs.limit(0), items).count() == 0
    assert ls.rank_documents(docs, items.limit(0)).count() == 0
