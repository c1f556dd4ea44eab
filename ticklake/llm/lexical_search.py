"""The best documents for each of a set of queries by weighted terms, exactly.

MaxScore with bounds for pairs of terms.  Documents are searched in segments.  The terms
of a query are taken two by two, and for each pair the documents that hold both are
listed once per segment, with the most that both add together.  A pair adds at most
that or what one of its terms adds alone, which is less than both maxima added up.
Pairs that together cannot reach the k-th best score are not essential: documents are
found through the others only, and probed for the rest while they can still compete.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import repeat
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from ticklake.llm.word_bytes import word_table

#: Documents and words of a segment; a longer document is one by itself.
SEGMENT_DOCS, SEGMENT_WORDS = 8192, 1 << 21
#: Terms of the queries that are answered in one pass over the documents.
PASS_TERMS = 1 << 18
_WORD_BYTES = word_table(digits=True)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


def _passes(items: Iterator[Row]) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """(id, terms) of the items in runs of about ``PASS_TERMS`` terms."""
    part, size = [], 0
    for item in items:
        terms = sorted(set(words_of(item["text"])))
        part.append((item["id"], terms))
        size += len(terms)
        if size >= PASS_TERMS:
            yield part
            part, size = [], 0
    if part:
        yield part


def _term_counts(terms: frozenset[bytes]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Documents that hold each term; the empty term stands for documents with any and for all their words."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holding, docs, total = Counter(), 0, 0
        for frame in frames:
            for text in frame["text"]:
                words = words_of(text)
                docs += bool(words)
                total += len(words)
                holding.update(terms.intersection(words))
        yield pd.DataFrame({"term": [b"", *holding], "docs": [docs, *holding.values()], "words": [total, *repeat(0, len(holding))]})

    return count


class Segment:
    """The postings of some documents, by term, with what each term adds to a document's score."""

    def __init__(self, words: list[np.ndarray], lengths: np.ndarray, weights: np.ndarray, docs: int, total: int):
        term, doc = np.concatenate(words), np.repeat(np.arange(len(words)), [len(w) for w in words])
        known = term >= 0
        entry, times = np.unique(term[known] * len(words) + doc[known], return_counts=True)
        term, self.doc = np.divmod(entry, len(words))
        long = 100 - 50 + 50 * lengths * docs // max(total, 1)
        self.adds = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * long[self.doc]))
        self.starts = np.searchsorted(term, np.arange(len(weights) + 1))
        self.size = len(words)
        self._together: dict[tuple[int, int], int] = {}

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.starts[term], self.starts[term + 1])
        return self.doc[part], self.adds[part]

    def most(self, pair: tuple[int, ...]) -> int:
        """The most that the terms of ``pair`` add to a document."""
        if pair not in self._together:
            lists = [self.postings(t) for t in pair]
            best = max((int(adds.max()) for _, adds in lists if len(adds)), default=0)
            if len(pair) == 2 and all(len(docs) for docs, _ in lists):
                _, a, b = np.intersect1d(lists[0][0], lists[1][0], assume_unique=True, return_indices=True)
                best = max(best, int((lists[0][1][a] + lists[1][1][b]).max())) if len(a) else best
            self._together[pair] = best
        return self._together[pair]

    def search(self, pairs: list[tuple[int, ...]], least: int) -> tuple[np.ndarray, np.ndarray]:
        """(documents, scores) of those that score at least ``least``, and above 0."""
        bounds = sorted(((self.most(p), p) for p in pairs), reverse=True)
        rest = np.append(np.cumsum([b for b, _ in bounds][::-1])[::-1], 0)
        essential = int(np.count_nonzero(rest[:-1] >= max(least, 1)))
        lists = [self.postings(t) for _, p in bounds[:essential] for t in p]
        if not lists:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        # whole numbers below 2^53 add up exactly in doubles
        score = np.bincount(np.concatenate([d for d, _ in lists]), np.concatenate([a for _, a in lists]), self.size).astype(np.int64)
        docs = np.flatnonzero(score)
        score = score[docs]
        for at in range(essential, len(bounds)):
            alive = score + rest[at] >= least
            docs, score = docs[alive], score[alive]
            for held, adds in map(self.postings, bounds[at][1]):
                if len(held) and len(docs):
                    place = np.minimum(np.searchsorted(held, docs), len(held) - 1)
                    score = score + np.where(held[place] == docs, adds[place], 0)
        alive = score >= max(least, 1)
        return docs[alive], score[alive]


def _search(queries: list[tuple[str | None, list[bytes]]], weights: dict[bytes, int], docs: int, total: int, k: int) -> Callable:
    """A function of documents that gives the ``k`` best of its part for each query."""
    terms = {t: i for i, t in enumerate(sorted(weights))}
    weight = np.array([weights[t] for t in terms], np.int64)
    asked = []
    for _, query in queries:
        # rare terms seldom meet, so that a pair of them adds little more than one alone
        held = sorted((terms[t] for t in query if t in terms), key=lambda t: (-weight[t], t))
        asked.append([tuple(held[i : i + 2]) for i in range(0, len(held), 2)])

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        ids, words, lengths = [], [], []

        def close() -> None:
            segment, names = Segment(words, np.array(lengths), weight, docs, total), np.array(ids)
            for i, pairs in enumerate(asked):
                found, scores = best[i]
                at, score = segment.search(pairs, int(scores[-1]) if len(scores) == k else 0)
                found, scores = np.append(found, names[at]), np.append(scores, score)
                top = np.lexsort((found, -scores))[:k]
                best[i] = found[top], scores[top]
            for part in (ids, words, lengths):
                part.clear()

        held = 0
        for frame in frames:
            for name, text in zip(frame["id"], frame["text"]):
                found = words_of(text)
                ids.append(name)
                lengths.append(len(found))
                words.append(np.fromiter(map(terms.get, found, repeat(-1)), np.int64, len(found)))
                held += len(found)
                if len(ids) == SEGMENT_DOCS or held >= SEGMENT_WORDS:
                    close()
                    held = 0
        if ids:
            close()
        for (item, _), (found, scores) in zip(queries, best):
            yield pd.DataFrame({"item": item, "id": found, "score": scores})

    return search


def rank_documents(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text", k: int = 50
) -> DataFrame:
    """The ``k`` best documents for each item: (item, rank from 1, id long, score).

    Terms are runs of letters and digits, A-Z in lower case; characters beyond ASCII
    count as letters.  Rare terms weigh more, repeats in a document add less and less,
    and long documents count less.  Each term of an item counts once.  Equal scores
    rank by id.  Documents that share no term with an item aren't returned for it.

    Null and empty texts have no terms.  Items that share an id are one, as are those
    without.  Documents without an id count in the statistics only; repeated rows are
    ranked each by itself.  Other columns are ignored; an empty table on either side
    gives an empty table.  Items are answered in passes over the documents, each for
    so many terms as fit a task.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    asked = items.groupBy(F.col(item_col).cast("string").alias("id")).agg(F.concat_ws(" ", F.collect_list(text_col)).alias("text"))
    found = docs.sparkSession.createDataFrame([], "item string, id long, score long")
    for queries in _passes(asked.toLocalIterator()):
        held = texts.select("text").mapInPandas(_term_counts(frozenset(t for _, terms in queries for t in terms)), "term binary, docs long, words long")
        counts = {bytes(r["term"]): r for r in held.groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("words").alias("words")).collect()}
        if b"" not in counts:
            continue
        whole = counts.pop(b"")
        weights = {t: floor(1000 * log((2 * whole["docs"] + 2) / (2 * r["docs"] + 1))) for t, r in counts.items()}
        search = _search(queries, weights, whole["docs"], whole["words"], k)
        found = found.union(texts.where("id is not null").mapInPandas(search, "item string, id long, score long"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select(F.col("item").cast(items.schema[item_col].dataType), "rank", "id", "score")
