import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ticklake.llm import components
from ticklake.llm import simhash_groups as sh

WORDS = [f"w{i}" for i in range(400)]


def plain_fingerprint(text, n=4):
    words = (text or "").lower().split()
    if not words:
        return 0
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(ids, prints, limit):
    root = list(range(len(ids)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= limit:
                root[find(i)] = find(j)
    least = {}
    for i, x in enumerate(ids):
        least[find(i)] = min(least.get(find(i), x), x)
    return {x: least[find(i)] for i, x in enumerate(ids)}


def edited_texts(seed, n):
    rng, texts = random.Random(seed), []
    for _ in range(n):
        if texts and rng.random() < 0.6:
            words = rng.choice(texts).split()
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
        else:
            words = rng.choices(WORDS, k=rng.randrange(60, 400))
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("block", [4096, 8])
def test_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(sh, "BLOCK", block)  # small blocks deal every shared key over several tasks
    texts = [*edited_texts(5, 240), None, "", " \n", "one", "ONE", "x" * 200_000, "a b c d " * 20_000]
    rows = [(100 + i, t, "other") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `group` string")
    got = sh.near_duplicate_groups(docs).toPandas()
    prints = [plain_fingerprint(t) for _, t, _ in rows]
    assert dict(zip(got["id"], got["fingerprint"].to_numpy().view(np.uint64).tolist())) == {r[0]: p for r, p in zip(rows, prints)}
    want = plain_groups([r[0] for r in rows], prints, 4)
    assert dict(zip(got["id"], got["group"])) == want
    assert 5 < len(set(want.values())) < len(want)


@pytest.mark.parametrize("limit", [1, 3, 4, 6])
def test_near_fingerprints_share_a_key_of_every_length(limit):
    rng = random.Random(limit)
    for length in range(2, limit + 2):
        keys = [bits for _, bits in sh._ring_keys(limit, length)]
        for _ in range(400):
            apart = sum(1 << x for x in rng.sample(range(64), limit))
            assert any(not apart & bits for bits in keys)


def test_keys_stay_small_when_the_table_grows():
    for prints in (10**5, 10**7, 10**9, 10**10):
        keys = sh._ring_keys(4, sh._key_length(prints, 4))
        assert all(prints >> bits.bit_count() <= sh.PER_KEY for _, bits in keys)


@pytest.mark.parametrize("length", [2, 3, 5])
def test_links_find_every_pair_within_the_limit(spark, monkeypatch, length):
    monkeypatch.setattr(sh, "_key_length", lambda prints, limit: length)
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(40)]
    prints = {b ^ sum(1 << x for x in rng.sample(range(64), k)) for b in base for k in (0, 3, 4, 5, 7)}
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    found = sh.links(spark.createDataFrame(signed, "fingerprint long"), 4).collect()
    pairs = {frozenset(x % (1 << 64) for x in r) for r in found}
    assert all((a ^ b).bit_count() <= 64 for a, b in map(tuple, pairs))
    together = sh.component_roots(spark.createDataFrame(found, "a long, b long")).toPandas()
    root = {a % (1 << 64): b for a, b in zip(together["node"], together["root"])}
    want = plain_groups(sorted(prints), sorted(prints), 4)
    for p in prints:
        for q in prints:
            assert (want[p] == want[q]) == (p == q or (p in root and root.get(p) == root.get(q)))


def test_nulls_repeats_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (3, "a b c d"), (3, "a b c d"), (None, None)], "doc_id long, text string")
    rows = sorted(map(tuple, sh.near_duplicate_groups(docs).collect()), key=str)
    assert [(r[0], r[2]) for r in rows] == [(3, 3), (3, 3), (None, 3), (None, None)]
    assert sh.near_duplicate_groups(docs.where(F.lit(False))).count() == 0


@pytest.mark.parametrize("at_once", [1 << 20, 0])
def test_long_path_is_one_component(spark, monkeypatch, at_once):
    monkeypatch.setattr(components, "ONE_TASK", at_once)
    edges = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    roots = sh.component_roots(edges).toPandas()
    assert len(roots) == 201 and roots["root"].nunique() == 1
