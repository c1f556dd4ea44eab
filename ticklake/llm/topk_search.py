"""Exact search for the vectors with the highest inner products, by MaxScore.

A component is a term with a signed weight.  Rows lie in small blocks with each
term's weights side by side, and the block's extremes bound what a term can add to a
score.  For each query, the terms that can lift a row over the current k-th best
score are essential and are added up for the whole block; the others are probed only
for rows that are still competitive.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.llm.checkpoints import settled

#: Rows and queries that one task compares.
SHARD_ROWS, QUERY_ROWS = 8192, 4096
_BLOCK_ROWS = 1024
#: Terms added between two looks at which rows are still competitive.
_PROBED_AT_ONCE = 8


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def _blocks(weights: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, weights by term, lowest and highest weight of each term) of each block of rows."""
    parts = [(at, weights[at : at + _BLOCK_ROWS].T.copy()) for at in range(0, len(weights), _BLOCK_ROWS)]
    return [(at, part, part.min(axis=1).clip(max=0), part.max(axis=1).clip(min=0)) for at, part in parts]


def best_of_shard(query: np.ndarray, own: int, ids: np.ndarray, blocks: list[tuple], k: int) -> tuple[np.ndarray, np.ndarray]:
    """(scores, ids) of the ``k`` best rows of a shard for one query, leaving out the row ``own``."""
    scores, found = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for first, weights, low, high in blocks:
        most = np.maximum(query * low, query * high)
        order = np.argsort(-most, kind="stable")
        rest = np.append(np.cumsum(most[order][::-1])[::-1], 0)
        full = len(scores) == k
        # the largest set of terms that together cannot reach the k-th best score is not essential
        essential = int(np.count_nonzero(rest[:-1] >= scores[-1])) if full else len(order)
        if full and not essential:
            continue
        rows, score = np.arange(weights.shape[1]), query[order[:essential]] @ weights[order[:essential]]
        for at in range(essential, len(order), _PROBED_AT_ONCE):
            alive = score + rest[at] >= scores[-1]
            rows, score = rows[alive], score[alive]
            terms = order[at : at + _PROBED_AT_ONCE]
            score = score + query[terms] @ weights[np.ix_(terms, rows)]
        names = ids[first + rows]
        scores, found = np.append(scores, score[names != own]), np.append(found, names[names != own])
        top = np.lexsort((found, -scores))[:k]
        scores, found = scores[top], found[top]
    return scores, found


def top_products(vectors: DataFrame, query_ids: str, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 1024, k: int = 10) -> DataFrame:
    """The ``k`` rows with the highest scores for each query: (query_id, rank from 1, id, score).

    Components become floor(scale * x) and the score is the inner product of these whole
    numbers, which must fit 64 bits.  Queries are the rows for which the SQL condition
    ``query_ids`` holds; each is compared with all rows of another id.  Equal scores
    rank by id.  Rows without an id, without a vector, or with a null or non-finite
    component take no part.  Shorter vectors count as 0 beyond their end.  Other
    columns are ignored; an empty table gives an empty table.
    """
    whole = F.transform(F.col(vector_col), lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = settled(
        vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()).where(finite)
        .select(F.col(id_col).cast("long").alias("id"), whole.alias("vector"), F.expr(query_ids).alias("asks"))
    )
    count, asked, width = rows.agg(F.count("*"), F.count_if("asks"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    shards, groups = max(1, ceil(count / SHARD_ROWS)), max(1, ceil(asked / QUERY_ROWS))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    data = rows.select("id", "vector", part(shards).alias("shard"), each(groups).alias("queries"))
    queries = rows.where("asks").select("id", "vector", part(groups).alias("queries"), each(shards).alias("shard"))

    def search(shard: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        ids, blocks = shard["id"].to_numpy(), _blocks(_matrix(shard["vector"], width))
        out = []
        for own, query in zip(asking["id"], _matrix(asking["vector"], width)):
            scores, found = best_of_shard(query, own, ids, blocks, k)
            out.append(pd.DataFrame({"query_id": own, "id": found, "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")

    found = data.groupBy("shard", "queries").cogroup(queries.groupBy("shard", "queries")).applyInPandas(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
