import random

import numpy as np
import pytest

from ticklake.llm import jaccard_groups as jg

WORDS = [f"w{i}" for i in range(500)]


def shingles(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def plain_groups(rows, n, percent):
    sets = [shingles(t, n) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (x, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), x), x)
    return sorted((x, len(sets[i]), least[find(i)]) for i, (x, _) in enumerate(rows))


def edited_texts(seed, n):
    rng, texts = random.Random(seed), []
    passage = " ".join(rng.choices(WORDS, k=60))
    for _ in range(n):
        if texts and rng.random() < 0.6:
            words = rng.choice(texts).split()
            for _ in range(rng.randrange(5)):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
        else:
            words = rng.choices(WORDS, k=rng.randrange(2, 300))
            if rng.random() < 0.4:
                words += passage.split()
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("blocks", [None, (4, 3000)])
def test_groups_equal_brute_force(spark, monkeypatch, blocks):
    if blocks:  # small blocks deal every shared shingle and every neighbourhood over several tasks
        monkeypatch.setattr(jg, "BLOCK_POINTS", blocks[0])
        monkeypatch.setattr(jg, "BLOCK_SHINGLES", blocks[1])
    texts = [*edited_texts(3, 250), None, None, "", " \n", "one", "ONE", "one two", "x" * 100_000, "a b c d " * 20_000, "b c d a " * 9_000, "É é", "é é"]
    rows = [(1000 - i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, `set` int, `group` int").repartition(3)
    got = sorted(map(tuple, jg.similar_groups(docs, shingle_words=4, percent=85).collect()))
    assert got == plain_groups(rows, 4, 85)
    assert 50 < len({g for _, _, g in got}) < 240


def test_repeated_rows_and_missing_ids(spark):
    long = " ".join(WORDS[:50])
    rows = [(7, long), (7, long), (3, long + " end"), (None, long), (5, None), (9, "other text"), (9, "one more")]
    got = jg.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.id or 0, r.n_shingles, r.group) for r in got) == [
        (0, 46, None), (3, 47, 3), (5, 0, 5), (7, 46, 3), (7, 46, 3), (9, 1, 9), (9, 1, 9)
    ]


def test_empty_table(spark):
    assert jg.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_tree_keeps_every_pair_within_the_bound():
    rng = np.random.default_rng(1)
    size = rng.integers(1, 60, 700)
    bucket = np.sort(rng.integers(0, 20, 700))
    order = np.lexsort((size, bucket))
    size, counts = size[order], np.stack([np.bincount(rng.integers(0, 8, n), minlength=8) for n in size[order]])
    got = {(int(a), int(b)) for x, y in jg.surviving_pairs(bucket, size, counts, 85) for a, b in zip(x, y)}
    shared = np.minimum(counts[:, None], counts).sum(axis=2)
    fits = (185 * shared >= 85 * (size[:, None] + size)) & (bucket[:, None] == bucket)
    assert got == set(zip(*(x.tolist() for x in np.nonzero(np.triu(fits, 1)))))
    # coordinates that end early bound less sharply, but lose nothing
    cut = {(int(a), int(b)) for x, y in jg.surviving_pairs(bucket, size, counts.clip(max=3), 85) for a, b in zip(x, y)}
    assert got < cut
