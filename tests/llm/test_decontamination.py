import random
import re

from pyspark.sql import functions as F

from ticklake.llm.decontamination import benchmark_overlap

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall((text or "").encode().lower())


def plain_overlap(text, items, window=10):
    words, hit, ids = words_of(text), set(), set()
    for name, item in items:
        other = words_of(item)
        n = min(window, len(other))
        known = {tuple(other[i : i + n]) for i in range(len(other) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in known:
                hit |= set(range(i, i + n))
                ids.add(str(name))
    return len(words), len(hit), sorted(ids)


def test_equals_brute_force(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(6)] + ["Über", "x9", "naïve"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 4, 7, 9, 10, 12, 30])))) for i in range(25)]
    items += [(3, items[5][1]), (90, None), (91, ""), (92, "- ! -"), (93, "the same " * 12)]
    texts = [None, "", "...", "the same " * 3000]
    for _ in range(150):
        parts = []
        for _ in range(rng.randrange(1, 4)):
            parts.append(" ".join(rng.choices([f"v{i}" for i in range(50)], k=rng.randrange(15))))
            taken = rng.choice(items)[1] or ""
            cut = rng.randrange(4)
            parts.append(rng.choice([", ", " -- ", "\n"]).join(taken.upper().split()[cut:]))
        texts.append(" ".join(parts))
    docs = [(i, t, 0) for i, t in enumerate(texts)] + [(5, texts[5], 1), (None, texts[6], 2), (2**62 + 1, texts[7], 3)]
    got = benchmark_overlap(
        spark.createDataFrame(docs, "doc_id long, text string, n_words int"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    want = [(i, *plain_overlap(t, items)) for i, t, _ in docs]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert sum(w[2] > 0 for w in want) > 50


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert benchmark_overlap(docs, items.where(F.lit(False))).collect() == [(1, 3, 0, [])]
    assert benchmark_overlap(docs.where(F.lit(False)), items).count() == 0
