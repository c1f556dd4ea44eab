import random
from collections import Counter
from math import log

import numpy as np
from pyspark.sql import functions as F

from ticklake.llm import language_id as li

SYLLABLES = {"aa": "ka mo ti lu ne", "bb": "sch ung ver ein lich", "cc": "été où ça ñu ão", "dd": "при вет мир как"}


def texts(seed, n, names=("aa", "bb", "cc")):
    rng, rows = random.Random(seed), []
    for i in range(n):
        name = names[i % len(names)]
        parts = SYLLABLES[name].split()
        rows.append((" ".join("".join(rng.choices(parts, k=rng.randrange(1, 4))) for _ in range(rng.randrange(2, 80))), name))
    return rows


def plain_chance(text, gram):
    """Interpolated Kneser-Ney written out over strings."""
    padded = " " * (li.ORDER - 1) + text
    counts = Counter(padded[i : i + li.ORDER] for i in range(len(text)))
    levels = {li.ORDER: counts}
    for n in range(li.ORDER - 1, 0, -1):
        levels[n] = Counter(g[1:] for g in levels[n + 1])

    def chance(g):
        if not g:
            return 1 / 65536
        same = {k: c for k, c in levels[len(g)].items() if k[:-1] == g[:-1]}
        if not same:
            return chance(g[1:])
        total = sum(same.values())
        return max(same.get(g, 0) - li.DISCOUNT, 0) / total + li.DISCOUNT * len(same) / total * chance(g[1:])

    return chance(gram)


def test_probabilities_equal_the_written_out_formula():
    models = li.LanguageModels.of({"x": np.unique(li._grams(li._symbols("banana bandana")), return_counts=True), "y": np.unique(li._grams(li._symbols("nab")), return_counts=True)})
    for gram in ("bana", "anan", " ban", "xxan", "andz", "zzzz", "dana", "nabn"):
        key = np.array([sum(ord(c) << 16 * (3 - i) for i, c in enumerate(gram))], np.uint64)
        got = models._log_chances(key, 4)[0]
        assert np.allclose(got, [log(plain_chance("banana bandana", gram)), log(plain_chance("nab", gram))], atol=1e-5)


def test_held_out_accuracy_and_unknown_language(spark):
    models = li.train(spark.createDataFrame(texts(1, 300), "text string, lang string"))
    held = spark.createDataFrame(texts(2, 90) + texts(3, 20, ("dd",)), "text string, lang string")
    rows = held.select("lang", models.identify("text").alias("r")).collect()
    known = [r for r in rows if r["lang"] != "dd"]
    assert sum(r["lang"] == r["r"]["language"] for r in known) >= 88
    assert sum(r["r"]["known"] for r in known) >= 85
    assert not any(r["r"]["known"] for r in rows if r["lang"] == "dd")
    assert all(0 <= r["r"]["score"] <= 1 for r in rows)


def test_odd_texts(spark, monkeypatch):
    odd = [(None, "aa"), ("", "bb"), ("12 !?", "cc"), ("kamo", None)]
    models = li.train(spark.createDataFrame(texts(1, 60) + odd, "text string, lang string"))
    given = spark.createDataFrame([(None,), ("",), ("1 - 2 👍",), ("𐐷𐐷",), ("KAMO TILU " * 50_000,)], "text string")
    got = [r[0]["language"] for r in given.select(models.identify("text")).collect()]
    assert got[:3] == ["und"] * 3 and got[3] in SYLLABLES and got[4] == "aa"
    whole = models.costs("kamo tilu nene")[0]
    monkeypatch.setattr(li, "_AT_ONCE", 5)
    assert np.allclose(models.costs("kamo tilu nene")[0], whole)


def test_nothing_to_learn_from(spark):
    models = li.train(spark.createDataFrame([("a", "aa")], "text string, lang string").where(F.lit(False)))
    assert spark.createDataFrame([("abc",)], "text string").select(models.identify("text").alias("r")).first()["r"]["language"] == "und"


def test_rare_languages_are_learnt_whatever_is_drawn(spark):
    """Forty made-up languages of one text each, and the same with more texts than are sampled."""
    rows = [(chr(0x4E00 + 9 * i) * 5 + chr(0x4E01 + 9 * i) * 5, f"l{i:02}") for i in range(40)]
    single = spark.createDataFrame(rows, "text string, lang string").coalesce(1)
    drawn = spark.range(40).select(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(10)) == 0).distinct().count()
    assert drawn == 2
    for labelled, most in ((single, 2000), (single.union(single), 2000), (single.crossJoin(spark.range(9)).drop("id"), 1)):
        models = li.train(labelled, sample_rows=most)
        assert models.languages == [name for _, name in rows]
        assert all(r["lang"] == r["r"]["language"] for r in single.select("lang", models.identify("text").alias("r")).collect())
