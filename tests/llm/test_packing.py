import os
import random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ticklake.llm.packing import best_fit_plan, pack, token_ids

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
#: Made-up texts with what tokenizers treat specially.
ODD = [
    "", " ", "It's DON'T we'll", "a<|endoftext|>b C", "<|ENDOFTEXT|> x", "é ̈a ÅÅ K", "ΣΑΣ ΟΔΟΣ.", "İstanbul ǅ",
    "tab\tand\x1cfile\x85next hard　wide", "l\r\nm\n\n n", "x" * 30_000, "漢字かな 123,456", "a‍b 👩‍💻", "\x00 nul",
]


def test_word_by_word_ids_equal_whole_text_ids():
    whole = Tokenizer.from_file(PATH)
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices("aB 'sé\n.1<|>́Σ ", k=60)) for _ in range(2000)]
    texts += [" ".join("".join(rng.choices("aÉñ3!…'.|<s", k=rng.randrange(1, 7))) for _ in range(20)) for _ in range(1000)]
    for text in texts:
        want = np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert token_ids(text, PATH, drops_blanks=True) == want == token_ids(text, PATH, drops_blanks=False), text[:50]


def plain_best_fit(counts, capacity):
    rooms = []
    for length in sorted((k for k, n in counts.items() for _ in range(n)), reverse=True):
        best = min((r for r in rooms if r >= length), default=None)
        if best is not None:
            rooms.remove(best)
        rooms.append((best or capacity) - length)
    return len(rooms)


@pytest.mark.parametrize("seed", range(5))
def test_plan_has_one_slot_for_each_piece(seed):
    rng = random.Random(seed)
    counts = {rng.randrange(1, 101): rng.randrange(1, 60) for _ in range(40)}
    filled, slots = {}, dict.fromkeys(counts, 0)
    runs = best_fit_plan(counts, 100)
    for i, (length, rank, first, each, offset) in enumerate(runs):
        same = [r[1] for r in runs if r[0] == length and r[1] > rank]
        n = min(same, default=counts[length]) - rank
        slots[length] += n
        for k in range(n):
            filled.setdefault(first + k // each, []).append((offset + k % each * length, length))
    assert slots == counts
    for places in filled.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 100
    assert len(filled) == plain_best_fit(counts, 100)


def test_pieces_hold_all_tokens_without_gaps(spark):
    rng = random.Random(2)
    texts = ODD + [None] + [" ".join(rng.choices(["one", "two's", "Three", "4"], k=rng.randrange(300))) for _ in range(120)]
    rows = [(i if i else None, t, 0) for i, t in enumerate(texts)] + [(7, texts[7], 0)]
    got = pack(spark.createDataFrame(rows, "doc_id long, text string, length int"), PATH, capacity=64, drops_blanks=True).toPandas()
    whole = Tokenizer.from_file(PATH)
    want = []
    for key, text, _ in rows:
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        for k, at in enumerate(range(0, len(ids), 64)):
            part = ids[at : at + 64]
            want.append((key or -1, k, at, len(part), crc32(np.array(part, "<u4").tobytes())))
    found = got[["id", "piece", "start", "length", "ids_crc32"]].fillna(-1).astype(int).itertuples(index=False, name=None)
    assert sorted(found) == sorted(want)
    for _, one in got.groupby("sequence_id"):
        one = one.sort_values("offset")
        assert one["offset"].tolist() == [0, *one["length"].cumsum().tolist()[:-1]] and one["length"].sum() <= 64


def test_empty_table(spark):
    docs = spark.createDataFrame([(1, "x")], "doc_id long, text string").where(F.lit(False))
    assert pack(docs, PATH).count() == 0
