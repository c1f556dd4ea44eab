"""Telling the language of a text by character language models.

Each language has an interpolated Kneser-Ney model.  The models share sorted hash
arrays of the n-grams that any of them has seen, with a log-probability for each
language beside every n-gram.  A text gets the language under which it costs the
fewest bits per character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.llm.byte_hash import mixed
from ticklake.llm.checkpoints import settled

#: Characters in the longest n-gram; each takes 16 bits of a 64-bit number.
ORDER = 4
#: The part taken off every count for n-grams not seen.
DISCOUNT = 0.75
UNKNOWN = "und"
_SYMBOLS = 1 << 16
_BLANK = 32
_LETTER = np.array([chr(c).isalpha() for c in range(_SYMBOLS)])
_AT_ONCE = 1 << 20


def _symbols(text: str | None) -> np.ndarray:
    """UTF-16 units of the lower-case text, with one blank for each run of other things than letters."""
    units = np.frombuffer((text or "").lower().encode("utf-16-le", "replace"), "<u2")
    letter = _LETTER[units] | (units >> 11 == 27)
    units = np.where(letter, units, _BLANK)
    return units[letter | np.append(letter[1:], False)].astype(np.uint64)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _grams(symbols: np.ndarray) -> np.ndarray:
    """The n-gram that ends at each symbol, its last character in the lowest bits; blanks come before the text."""
    padded = np.concatenate([np.full(ORDER - 1, _BLANK, np.uint64), symbols])
    grams = np.zeros(len(symbols), np.uint64)
    for k in range(ORDER):
        grams = grams << np.uint64(16) | padded[k : k + len(symbols)]
    return grams


def _last(grams: np.ndarray, n: int) -> np.ndarray:
    return grams & np.uint64((1 << 16 * n) - 1)


class _HashArray:
    """Rows of values by key, found by binary search over the sorted hashes of the keys."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(hashes := mixed(keys))
        self.hashes, self.values = hashes[order], values[order].astype(np.float32)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(whether each key is there, its row)."""
        if not len(self.hashes):
            return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
        hashes = mixed(keys)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return self.hashes[at] == hashes, at


def _kneser_ney(grams: np.ndarray, counts: np.ndarray) -> list[tuple[dict, dict]]:
    """For orders 1 to ORDER of one language: discounted shares by n-gram, and what is left by context.

    Below the highest order a count is the number of different characters seen
    before the n-gram.
    """
    levels = []
    for n in range(ORDER, 0, -1):
        contexts, where = np.unique(grams >> np.uint64(16), return_inverse=True)
        total, kinds = np.bincount(where, counts), np.bincount(where)
        levels.append(((grams, (counts - DISCOUNT * np.minimum(counts, 1)) / total[where]), (contexts, DISCOUNT * kinds / total)))
        grams, counts = np.unique(_last(grams, n - 1), return_counts=True)
    return levels[::-1]


def _aligned(tables: list[tuple[np.ndarray, np.ndarray]], default: float) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all tables, and each table's values for them side by side."""
    keys = np.unique(np.concatenate([k for k, _ in tables]))
    values = np.full((len(keys), len(tables)), default)
    for i, (k, v) in enumerate(tables):
        values[np.searchsorted(keys, k), i] = v
    return keys, values


@dataclass
class LanguageModels:
    """``grams[n - 1]`` and ``rests[n - 1]``: log-probabilities and log back-off weights of order n."""

    languages: list[str]
    grams: list[_HashArray]
    rests: list[_HashArray]
    limit: np.ndarray | None = None

    @classmethod
    def of(cls, counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModels:
        """Models from each language's distinct n-grams and their counts."""
        models = cls(sorted(counts), [], [])
        levels = [_kneser_ney(*counts[name]) for name in models.languages]
        for n in range(1, ORDER + 1) if levels else ():
            keys, share = _aligned([level[n - 1][0] for level in levels], 0.0)
            contexts, rest = _aligned([level[n - 1][1] for level in levels], 1.0)
            models.rests.append(_HashArray(contexts, np.log(rest)))
            left = np.exp(models._rest(n, keys))
            lower = np.exp(models._log_chances(_last(keys, n - 1), n - 1))
            models.grams.append(_HashArray(keys, np.log(share + left * lower)))
        return models

    def _rest(self, n: int, keys: np.ndarray) -> np.ndarray:
        seen, at = self.rests[n - 1].find(keys >> np.uint64(16))
        return np.where(seen[:, None], self.rests[n - 1].values[at], 0.0)

    def _log_chances(self, keys: np.ndarray, n: int) -> np.ndarray:
        """Each language's log-probability of the last character of n-grams after the others."""
        if n == 0:
            return np.full((len(keys), len(self.languages)), -np.log(_SYMBOLS))
        seen, at = self.grams[n - 1].find(keys)
        out = self.grams[n - 1].values[at]
        new = np.flatnonzero(~seen)
        if len(new):
            out[new] = self._rest(n, keys[new]) + self._log_chances(_last(keys[new], n - 1), n - 1)
        return out

    def costs(self, text: str | None) -> tuple[np.ndarray, int]:
        """Each language's cross-entropy per character, and the number of characters."""
        symbols = _symbols(text)
        total = np.zeros(len(self.languages))
        for at in range(0, len(symbols), _AT_ONCE):
            part = _grams(symbols[max(0, at - ORDER + 1) : at + _AT_ONCE])
            total -= self._log_chances(part[min(at, ORDER - 1) :], ORDER).sum(axis=0, dtype=float)
        return total / max(1, len(symbols)), len(symbols)

    def identify(self, text: str) -> Column:
        """A struct of language, score and known for a text column.

        ``language`` is ``und`` for null texts and texts without a letter, with score
        0; any other text gets the learnt language with the lowest cost, the first
        by name in a tie.  ``score`` is that language's share of the likelihood, taken per
        character and for 20 characters at most.  ``known`` is false where the cost is
        beyond what held-back texts of the language reach, as for a language that
        was not learnt.
        """

        @F.pandas_udf("language string, score double, known boolean")
        def of(texts: pd.Series) -> pd.DataFrame:
            rows = []
            for text in texts:
                if not self.languages or not has_letter(text):
                    rows.append((UNKNOWN, 0.0, False))
                    continue
                cost, length = self.costs(text)
                best = int(cost.argmin())
                share = 1 / np.exp((cost[best] - cost) * min(length, 20)).sum()
                rows.append((self.languages[best], share, self.limit is None or bool(cost[best] <= self.limit[best])))
            return pd.DataFrame(rows, columns=["language", "score", "known"])

        return of(F.col(text).cast("string"))


def _gram_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for name, texts in frame.groupby("lang")["text"]:
            grams, counts = np.unique(np.concatenate([_grams(_symbols(t)) for t in texts]), return_counts=True)
            yield pd.DataFrame({"lang": name, "gram": grams.view(np.int64), "count": counts})


def train(labelled: DataFrame, sample_rows: int = 2000) -> LanguageModels:
    """Models from ``labelled`` (text string, lang string).

    Learns from about ``sample_rows`` texts of each language at most, drawn by a hash of
    the row's place.  One in ten of them is held back: 1.2 times the highest cost of
    these texts under their own model is the limit beyond which a text counts as
    unknown.  A language that would have nothing left to learn from holds no text back,
    and has no such limit.  Rows without a text, a letter or a language are left out.
    """
    usable = labelled.where("text rlike '\\\\p{L}' and lang is not null").select("text", "lang", F.monotonically_increasing_id().alias("row"))
    draw = F.pmod(F.xxhash64("row"), F.lit(1 << 30)) / (1 << 30)
    sizes = usable.groupBy("lang").agg(F.count("*"), F.min(draw)).collect()
    # the lowest draw is always in, however small the share
    shares = [F.lit(x) for name, n, lowest in sizes for x in (name, max(sample_rows / n, lowest))]
    share = F.create_map(*shares or [F.lit(""), F.lit(0.0)])
    sample = settled(usable.where(draw <= share[F.col("lang")]).select("lang", "text", (F.pmod(F.xxhash64("row", F.lit(1)), F.lit(10)) == 0).alias("held")))
    learnt = [name for name, in sample.where("not held").select("lang").distinct().collect()]
    held = F.col("held") & F.col("lang").isin(learnt)
    counts = (
        sample.where(~held).select("lang", "text").mapInPandas(_gram_counts, "lang string, gram long, count long")
        .groupBy("lang", "gram").agg(F.sum("count").alias("count")).toPandas()
    )
    models = LanguageModels.of(
        {name: (part["gram"].to_numpy().view(np.uint64), part["count"].to_numpy()) for name, part in counts.groupby("lang")}
    )

    @F.pandas_udf("double")
    def own_cost(texts: pd.Series, names: pd.Series) -> pd.Series:
        return pd.Series([float(models.costs(t)[0][models.languages.index(n)]) for t, n in zip(texts, names)])

    highest = dict(sample.where(held).select("lang", own_cost("text", "lang").alias("cost")).groupBy("lang").agg(F.max("cost")).collect())
    models.limit = np.array([1.2 * highest.get(name, np.inf) for name in models.languages])
    return models
