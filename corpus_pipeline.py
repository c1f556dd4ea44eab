"""Preparing a document collection for training, stage by stage.

Each stage takes (spark, docs, folder of stored tables) and works on all that the stage
before it kept.  All stages but the last return the columns of documents.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from string import punctuation
from uuid import uuid4

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm import queries
from ticklake.llm.checkpoints import settled
from ticklake.llm.decontamination import benchmark_overlap
from ticklake.llm.packing import pack
from ticklake.llm.repeated_spans import remove_repeated_spans
from ticklake.llm.simhash_groups import near_duplicate_groups
from ticklake.sinks.paths import scratch_root


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    model = queries.toxicity_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(model.score("text") < queries.TOXIC_SCORE)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; documents without an id stay.

    Of rows that share an id one stays.  Only such rows are compared with each other,
    so that the texts of all others need no exchange.
    """
    groups = settled(near_duplicate_groups(docs, shingle_words=4, limit=4).select(F.col("id").alias("doc_id"), "group"))
    later = groups.where("doc_id <> group").select("doc_id").distinct()
    repeated = settled(groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return docs.join(later, "doc_id", "left_anti").select(docs.columns)
    once = docs.join(later.union(repeated), "doc_id", "left_anti")
    one_each = docs.join(repeated.join(later, "doc_id", "left_anti"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.union(one_each).select(docs.columns)


#: A repeated passage is cut if it has more words than this, or at least so many bytes.
PASSAGE_WORDS, PASSAGE_BYTES = 50, 400
#: Bytes of the shortest passage with more words: one letter each and blanks between them.
_SHORTEST = 2 * PASSAGE_WORDS + 1
_INSIDE_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]{2}")


def cut_repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents without the long passages that occur more than once in the collection.

    Passages that follow each other without a gap count as one.  A character of which
    only a part would remain goes as well.  Texts without such passages stay as they
    are, null included.
    """
    found = remove_repeated_spans(docs, length=_SHORTEST).withColumn("kept", _without_passages("text", "spans"))
    changed = F.col("kept").isNotNull()
    cut = found.withColumn("n_chars", F.when(changed, F.length("kept")).otherwise(F.col("n_chars"))).withColumn("text", F.coalesce("kept", "text"))
    return cut.select(docs.columns)


def _whole_words(data: bytes, start: int, end: int) -> int:
    """Words between two places, without those that go on beyond them."""
    words = sum(bool(word.strip(punctuation.encode())) for word in data[start:end].split())
    return words - sum(bool(_INSIDE_WORD.fullmatch(data[max(0, at - 1) : at + 1])) for at in (start, end))


def _without_passages(text: str, spans: str) -> Column:
    """The text without those of ``spans`` that are long enough to be cut; null if none is."""

    def rest(value: str | None, found: list) -> str | None:
        if not len(found):
            return None
        data = value.encode("utf-8", "replace")
        long = [(a, b) for a, b in found if b - a >= PASSAGE_BYTES or _whole_words(data, a, b) > PASSAGE_WORDS]
        edges = [0, *(edge for span in long for edge in span), len(data)]
        return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])).decode("utf-8", "ignore") if long else None

    @F.pandas_udf("string")
    def cut(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([rest(t, s) for t, s in zip(texts, found)], dtype=object)

    return cut(text, spans)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no ten-word window of a benchmark item."""
    found = benchmark_overlap(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), window=10)
    return docs.join(found.where("n_hit > 0").select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of every document goes in training sequences of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(docs, path, capacity=2048, drops_blanks=True).withColumnRenamed("id", "doc_id")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated text", cut_repeated_text),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The last stage's rows for ``documents`` in ``folder``.

    What each stage keeps is written below the shared checkpoint folder and read
    again by the next, so that a lost executor costs no more than one stage's work.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    root = f"{scratch_root(spark)}/corpus-{uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
