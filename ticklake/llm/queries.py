"""Corpus jobs over a folder of stored tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm import language_id
from ticklake.llm.decontamination import benchmark_overlap
from ticklake.llm.jaccard_groups import similar_groups
from ticklake.llm.lexical_search import rank_documents
from ticklake.llm.license_scan import scan_licenses
from ticklake.llm.packing import pack
from ticklake.llm.repeated_spans import remove_repeated_spans
from ticklake.llm.simhash_groups import near_duplicate_groups
from ticklake.llm.source_divergence import audit_sources
from ticklake.llm.topk_search import top_products
from ticklake.llm.toxicity import ToxicityModel, train
from ticklake.llm.uniform_shards import shuffle_into_shards
from ticklake.llm.url_rules import ALLOW, BLOCK, judge_urls, path_of

#: Hosts and paths that are allowed or blocked whatever the labels say.
URL_RULES = {"org/": ALLOW, "example.org/es/": BLOCK, "example.org/en/1": BLOCK, "com/fr/": ALLOW, "com/de/": BLOCK}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group, for deduplication."""
    groups = near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=4, limit=4)
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("group").alias("component_id"),
    )


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A uniformly random order of all documents, cut into 24 shards of equal row counts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return shuffle_into_shards(docs, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats ten-word windows of benchmark items, and of which items."""
    found = benchmark_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window=10)
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document goes in training sequences of 2048 tokens.

    Reads ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(_table(spark, folder, "documents"), path, capacity=2048, drops_blanks=True).withColumnRenamed("id", "doc_id")


#: Documents scored at least this high count as toxic.
TOXIC_SCORE = 0.7


def _held_out(parts: int, part: int) -> Column:
    """True for the documents, one in ``parts``, that training must not see."""
    number = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))
    return F.coalesce(number == part, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The classifier learnt from the labels of two thirds of the documents."""
    return train(docs, labels.where(~_held_out(3, 1)))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score; ``held_out`` marks those whose labels were not used."""
    docs = _table(spark, folder, "documents")
    model = toxicity_model(docs, _table(spark, folder, "labels"))
    return docs.select("doc_id", _held_out(3, 1).alias("held_out"), model.score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_SCORE).cast("int")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learnt from three quarters of the documents."""
    docs = _table(spark, folder, "documents")
    models = language_id.train(docs.where(~_held_out(4, 2)))
    found = docs.select("doc_id", _held_out(4, 2).alias("held_out"), models.identify("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.known")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten embeddings with the highest inner products for every hundredth one, exactly."""
    found = top_products(_table(spark, folder, "embeddings"), "vec_id % 100 = 0", scale=1024, k=10)
    return found.withColumnRenamed("id", "vec_id")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page, judged by its address alone.

    A page's address ends in the number of the document it shows; pages of toxic
    or low-quality documents are the unwanted ones to learn from.
    """
    pages = _table(spark, folder, "pages").select("page_id", "url")
    number = F.regexp_extract(path_of("url"), r"/(\d{1,18})(\.html)?/?$", 1)
    labels = _table(spark, folder, "labels").select("doc_id", ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("unwanted"))
    labelled = pages.withColumn("doc_id", number.try_cast("long"))
    judged = judge_urls(pages, labelled.join(labels, "doc_id").select("url", "unwanted"), URL_RULES)
    return judged.withColumnRenamed("id", "page_id")


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without the 400-byte strings that occur more than once."""
    cut = remove_repeated_spans(_table(spark, folder, "documents").select("doc_id", "text"), length=400)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select(
        "doc_id", size.alias("n_bytes"),
        (size - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notice that every document carries, if any, and where it stands."""
    return scan_licenses(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of documents that share 85% of their four-word shingles."""
    groups = similar_groups(_table(spark, folder, "documents"), shingle_words=4, percent=85)
    return groups.withColumnsRenamed({"id": "doc_id", "group": "component_id"})


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the vocabularies of the sources of each language lie apart, and the terms that mark each."""
    return audit_sources(_table(spark, folder, "documents"), min_docs=3, top_terms=200)


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents closest to every benchmark item by their words, to review what training data says about it."""
    found = rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=50)
    return found.withColumnsRenamed({"item": "item_id", "id": "doc_id"})
