import random

import numpy as np

from ticklake.llm.toxicity import present, train

#: Made-up insults, so that the test needs no real ones.
RUDE = ["grumblefoot", "snoutwit", "mudbrained", "Échauffé"]


def texts(seed, n):
    rng, rows = random.Random(seed), []
    for _ in range(n):
        words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 8))) for _ in range(rng.randrange(5, 120))]
        toxic = int(rng.random() < 0.2)
        for _ in range(toxic * rng.randrange(1, 4)):
            words.insert(rng.randrange(len(words)), rng.choice(RUDE))
        rows.append((" ".join(words), toxic))
    return rows


def fit(spark, rows):
    numbered = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, toxic int").repartition(3)
    return train(numbered.select("doc_id", "text"), numbered.select("doc_id", "toxic"))


def test_held_out_accuracy(spark):
    model = fit(spark, texts(1, 900))
    held = texts(2, 300)
    scores = model.scores([t for t, _ in held])
    assert np.mean((scores >= 0.7) == [x for _, x in held]) > 0.97
    assert ((scores >= 0) & (scores <= 1)).all()


def test_odd_texts_and_missing_labels(spark):
    rows = [*texts(3, 200), (None, 1), ("x", None), (None, None), ("", 0)]
    model = fit(spark, rows)
    given = [(None,), ("",), ("snoutwit " * 100_000,), ("\n\t",), ("snoutwit",)]
    got = [r[0] for r in spark.createDataFrame(given, "text string").select(model.score("text")).collect()]
    assert got[0] == got[1] == got[3] < 0.5 < got[2] == got[4]


def test_without_labels_of_both_kinds(spark):
    assert fit(spark, [("a b", 0)]).scores(["a", None]).tolist() == [0, 0]
    assert fit(spark, []).scores(["a"]).tolist() == [0]


def test_each_ngram_counts_once_per_text_and_stays_within_a_word():
    (text, gram), = present(["abcdefgh abcdefgh", "xy", None, "abcdefgh"])
    assert set(text.tolist()) == {0, 3}
    assert gram[text == 0].tolist() == gram[text == 3].tolist()
