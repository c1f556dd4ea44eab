"""Scoring texts for toxicity with a linear classifier on character n-grams.

Features say whether an n-gram occurs in a text.  Each is scaled by its naive
Bayes log-count ratio between toxic and other labelled texts, and a logistic
regression weighs the scaled features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.llm.byte_hash import RangeHashes, slices
from ticklake.llm.checkpoints import settled

#: N-gram lengths in bytes of the lower-case text; a blank marks either end of a word.
WIDTHS = (5, 7, 8, 9)
#: The log-likelihood ratio that an n-gram needs to count; chance exceeds it once in 100,000 n-grams.
LEAST_SURPRISE = 20
#: N-grams are told apart by so many bits of their hash.
_HASH_BITS = 22
#: ASCII bytes other than letters and digits part words.
_WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def present(texts: list[str | None], kept: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text, n-gram) for each n-gram that occurs in a text, once; only those that ``kept`` marks, if given."""
    plain = (b" ".join((t or "").lower().encode("utf-8", "replace").translate(_WORD_BYTES).split()) for t in texts)
    for first, part in slices(plain):
        data = np.frombuffer(b" " + b" ".join(part) + b" ", np.uint8)
        starts = np.cumsum([0, *(len(t) + 1 for t in part)])
        blanks, hashes = np.cumsum(data == 32, dtype=np.int32), RangeHashes(data)
        found = []
        for width in WIDTHS:
            gram = (hashes.windows(width) >> np.uint64(64 - _HASH_BITS)).astype(np.int64)
            within = blanks[width - 2 : len(gram) + width - 2] == blanks[: len(gram)]
            if kept is not None:
                within &= kept[gram]
            at = np.flatnonzero(within)
            text = np.searchsorted(starts, at, "right") - 1
            found.append(text << _HASH_BITS | gram[at])
        both = np.unique(np.concatenate(found))
        yield first + (both >> _HASH_BITS), both & ((1 << _HASH_BITS) - 1)


@dataclass
class ToxicityModel:
    """Weights of the n-grams that matter, by hash; all others weigh nothing."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The chance, from 0 to 1, that each text would be labelled toxic."""
        kept = np.zeros(1 << _HASH_BITS, bool)
        kept[self.grams] = True
        total = np.full(len(texts), self.bias)
        for text, gram in present(texts, kept):
            total += np.bincount(text, self.weights[np.searchsorted(self.grams, gram)], len(texts))
        return 1 / (1 + np.exp(-total))

    def score(self, text: str) -> Column:
        """``scores`` of a text column; null and empty texts get the score of a text without any feature."""

        @F.pandas_udf("double")
        def scores(texts: pd.Series) -> pd.Series:
            return pd.Series(self.scores(texts.tolist()))

        return scores(F.col(text).cast("string"))


def _gram_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros((2, 1 << _HASH_BITS), np.int32)
    for frame in frames:
        toxic = frame["toxic"].to_numpy(bool)
        for text, gram in present(frame["text"].tolist()):
            for total, found in zip(counts, (gram, gram[toxic[text]])):
                np.add.at(total, found, 1)
    at = np.flatnonzero(counts[0])
    yield pd.DataFrame({"gram": at, "texts": counts[0][at], "toxic": counts[1][at]})


def _logistic(row: np.ndarray, column: np.ndarray, value: np.ndarray, label: np.ndarray, width: int, ridge: float):
    """Weights and bias of a ridge logistic regression on sparse rows, by accelerated gradient steps."""
    n = len(label)
    largest = np.bincount(row, value**2, n).max(initial=0) + 1
    step = 4 / (largest + 4 * ridge)
    w = seen = np.zeros(width + 1)
    for k in range(1, 1001):
        ahead = seen + (k - 1) / (k + 2) * (seen - w)
        w = seen
        chance = 1 / (1 + np.exp(-(np.bincount(row, value * ahead[column], n) + ahead[-1])))
        slope = np.bincount(column, value * (chance - label)[row], width + 1) / n
        slope[-1] = (chance - label).mean()
        slope[:-1] += ridge * ahead[:-1]
        seen = ahead - step * slope
    return seen[:-1], float(seen[-1])


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", features: int = 4096, sample_rows: int = 20_000, ridge: float = 1e-4
) -> ToxicityModel:
    """A model from ``docs`` (id, text) and ``labels`` (id, toxic 0 or 1).

    Learns from ``sample_rows`` labels at most, chosen by a hash of the id, so that
    training costs the same however many there are.  The ``features`` n-grams whose
    share of toxic texts departs most clearly from the average are kept.  Null
    labels are left out; without rows of both labels every text scores that of the
    only label, or 0.
    """
    chosen = labels.where("toxic is not null").select(id_col, F.col("toxic").cast("int"))
    chosen = chosen.orderBy(F.xxhash64(id_col), id_col, "toxic").limit(sample_rows)
    labelled = settled(docs.select(id_col, F.col("text").cast("string")).join(F.broadcast(chosen), id_col).select("text", "toxic"))
    labelled = labelled.coalesce(8)
    total, toxic = labelled.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if toxic in (0, total):
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), np.inf if toxic else -np.inf)
    share = toxic / total

    def part(n: Column, chance: float) -> Column:
        return F.when(n > 0, 2 * n * F.log(n / (chance * F.col("texts")))).otherwise(0)

    surprise = part(F.col("toxic"), share) + part(F.col("texts") - F.col("toxic"), 1 - share)
    counts = (
        labelled.mapInPandas(_gram_counts, "gram long, texts long, toxic long")
        .groupBy("gram").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .where(surprise > LEAST_SURPRISE).orderBy(surprise.desc(), "gram").limit(features).toPandas().sort_values("gram")
    )
    grams = counts["gram"].to_numpy(np.int64)
    in_toxic, in_other = counts["toxic"].to_numpy(), (counts["texts"] - counts["toxic"]).to_numpy()
    ratio = np.log((in_toxic + 1) / (toxic + 2)) - np.log((in_other + 1) / (total - toxic + 2))
    kept = np.zeros(1 << _HASH_BITS, bool)
    kept[grams] = True

    def columns(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            held = [np.zeros(0, np.int64)] * len(frame)
            for text, gram in present(frame["text"].tolist(), kept):
                for k, part in zip(np.unique(text), np.split(np.searchsorted(grams, gram), np.flatnonzero(np.diff(text)) + 1)):
                    held[k] = part
            yield pd.DataFrame({"toxic": frame["toxic"], "held": held})

    sample = labelled.mapInPandas(columns, "toxic int, held array<long>").toPandas()
    held = [np.asarray(h, np.int64) for h in sample["held"]]
    row = np.repeat(np.arange(len(held)), [len(h) for h in held])
    column = np.concatenate([*held, np.zeros(0, np.int64)])
    weights, bias = _logistic(row, column, ratio[column], sample["toxic"].to_numpy(float), len(grams), ridge)
    return ToxicityModel(grams, weights * ratio, bias)
