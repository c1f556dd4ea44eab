import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ticklake.llm import hot_keys
from ticklake.llm import repeated_spans as rs
from ticklake.llm.suffix_merge import common_prefix, front_coded, merged


def plain_cut(texts, length):
    data = [(t or "").encode() for t in texts]
    windows = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if windows[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        edges = [i for i in range(len(d) + 1) if (0 < i and gone[i - 1]) != (i < len(d) and gone[i])]
        out.append((edges, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def shared_texts(seed, n):
    rng = random.Random(seed)
    some = lambda k: "".join(rng.choices("abcde é", k=k))
    passages = [some(rng.randrange(30, 200)) for _ in range(12)]
    texts = [None, "", "short", "ab" * 300, "ab" * 301 + "c", "x" * 41, "xy" + "x" * 40]
    for _ in range(n):
        text = "".join(rng.choice(passages)[rng.randrange(20) :] + some(rng.randrange(60)) for _ in range(rng.randrange(5)))
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(text) + 1)
            text = text[:at] + some(1) + text[at + rng.randrange(2) :]
        texts.append(text)
    return texts + texts[10:14]


@pytest.mark.parametrize("many, hot", [(20_000, 1000), (2, 1000), (20_000, 3)])
def test_equals_brute_force(spark, monkeypatch, many, hot):
    monkeypatch.setattr(hot_keys, "HOT_ROWS", hot)  # 3: rows of most keys are dealt over several places
    monkeypatch.setattr(rs, "MERGED_RUNS", many)  # 2: windows of nearly all anchors are counted instead of merged
    monkeypatch.setattr(rs, "_TASK_RUNS", 100)
    texts = shared_texts(many, 150) + ["copied " * 9] * 5
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, kept string").repartition(4)
    got = {r["doc_id"]: r for r in rs.remove_repeated_spans(docs, length=40).collect()}
    want = plain_cut(texts, 40)
    assert len(got) == len(texts)
    for i, (edges, kept) in enumerate(want):
        assert ([x for s in got[i]["spans"] for x in s], bytes(got[i]["kept"])) == (edges, kept), texts[i]
    assert 40 < sum(bool(e) for e, _ in want) < len(want)


def test_suffixes_of_many_texts_are_sorted_together():
    rng = random.Random(5)
    texts = ["".join(rng.choices("abcd", k=200_000)) for _ in range(6)]
    frame = pd.DataFrame({"key": range(6), "text": texts})
    found = pd.concat(rs._find_runs(iter([frame]), 40))
    listed = found.groupby("text")["run"].apply(lambda runs: runs.tolist()[:500])
    frame["run"], frame["single"] = listed, [[True] * 500] * 6
    rows = pd.concat(rs._sorted_runs(iter([frame.iloc[:3], frame.iloc[3:]]), 40, tasks=7))
    assert sorted(rows["task"]) == list(range(7))
    assert sum(map(len, rows["run"])) == 3000


def test_empty_table_and_text_without_repeats(spark):
    docs = spark.createDataFrame([(None, "abc" + "".join(map(str, range(9000)))), (1, None)], "doc_id long, text string")
    assert [r["spans"] for r in rs.remove_repeated_spans(docs).collect()] == [[], []]
    assert rs.remove_repeated_spans(docs.where(F.lit(False))).count() == 0


def test_merge_keeps_order_and_shared_lengths():
    rng = random.Random(1)
    for many in (1, 2, 3, 5, 8, 13):
        runs = [sorted(bytes(rng.choices(b"ab", k=rng.randrange(9))) for _ in range(rng.randrange(40))) for _ in range(many)]
        out = list(merged([front_coded(run) for run in runs]))
        assert [s for _, _, s in out] == sorted(sum(runs, []))
        assert all(n == common_prefix(a, b) for (n, _, b), (_, _, a) in zip(out[1:], out))
