import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, words):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 8))) for _ in range(words))


@pytest.fixture()
def stored(spark, scratch):
    """Made-up documents: 300 clean, then toxic, copied, with a shared passage, and with a benchmark item."""
    rng = random.Random(8)
    texts = {i: prose(rng, 150) for i in range(300)}
    toxic = {i: f"{prose(rng, 30)} snoutwit {prose(rng, 30)} mudbrained" for i in range(300, 360)}
    copies = {400: texts[7], 401: texts[7] + " end"}
    passage, item = prose(rng, 120), prose(rng, 25)
    shared = {500: f"{prose(rng, 90)} {passage}", 501: f"{passage} {prose(rng, 90)}"}
    leaked = {600: f"{prose(rng, 90)} {item.upper()}, {prose(rng, 20)}"}
    rows = [(i, t, "en", "s", len(t)) for i, t in (texts | toxic | copies | shared | leaked).items()]
    rows += [(None, prose(rng, 80), None, None, None), (700, None, "en", "s", 0), (8, texts[8], "en", "s", len(texts[8]))]
    tables = {
        "documents": spark.createDataFrame(rows, DOCS),
        "labels": spark.createDataFrame([(i, int(i in toxic)) for i in (texts | toxic) if i % 5], "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame([(1, item)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{scratch}/tables/{name}.parquet")
    return f"{scratch}/tables", passage


def test_each_stage_does_its_work_and_keeps_clean_documents(spark, stored, scratch):
    folder, passage = stored
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        kept.append(docs.collect())
        assert number == 4 or docs.columns == DOCS.replace(" long", "").replace(" string", "").split(", ")
    ids = [sorted(-1 if r["doc_id"] is None else r["doc_id"] for r in stage) for stage in kept]
    clean = {*range(300), 500, 501, 600, 700, -1}
    assert set(ids[0]) == clean | {400, 401} and ids[0].count(8) == 2
    assert ids[1] == ids[2] == sorted(clean)
    assert not any(passage[20:-20] in (r["text"] or "") for r in kept[2]) and sum(passage in (r["text"] or "") for r in kept[1]) == 2
    assert {r["doc_id"]: r["text"] for r in kept[2] if (r["doc_id"] or 0) < 300} == {r["doc_id"]: r["text"] for r in kept[1] if (r["doc_id"] or 0) < 300}
    assert all(r["n_chars"] == len(r["text"]) for r in kept[2] if r["doc_id"] in (500, 501))
    assert ids[3] == sorted(clean - {600})
    assert set(ids[4]) == set(ids[3])


def test_stages_take_an_empty_table(spark, stored):
    docs = spark.read.parquet(f"{stored[0]}/documents.parquet").where("false")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, stored[0]).count() == 0, name


def test_repeated_passages_of_over_fifty_words_are_cut(spark):
    """Made-up passages, each in two documents, beside documents that share nothing long."""
    rng = random.Random(5)
    passages = {n: prose(rng, n) for n in (30, 50, *range(51, 66))} | {99: " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=51))}
    clean = {i: prose(rng, 120) for i in range(40)}
    shared = {100 * n + i: (f"{prose(rng, 40)}{'xy'[i]}a", p, f"b{'xy'[i]}{prose(rng, 40)}") for n, p in passages.items() for i in (0, 1)}
    texts = clean | {i: " ".join(parts) for i, parts in shared.items()}
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in texts.items()], DOCS)
    got = {r["doc_id"]: r for r in corpus_pipeline.cut_repeated_text(spark, docs, "").collect()}
    assert len(got) == len(texts) and all(r["n_chars"] == len(r["text"]) for r in got.values())
    for i, text in texts.items():
        if i < 5100:
            assert got[i]["text"] == text
        else:
            before, passage, after = shared[i]
            assert got[i]["text"] == before[:-1] + after[1:], i


def test_run_returns_the_last_stage(spark, stored):
    packed = corpus_pipeline.run(spark, stored[0])
    assert packed.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    assert packed.select("doc_id").distinct().count() == 304
