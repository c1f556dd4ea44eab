"""Finding benchmark text in training documents by winnowing.

Of every window of consecutive words, the word group with the smallest hash is
its fingerprint, on both sides.  A document that repeats a benchmark window
therefore shares its fingerprint; fingerprints are joined and each hit is
extended over the neighbouring words, which decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.byte_hash import RangeHashes, slices
from ticklake.llm.checkpoints import settled
from ticklake.llm.prefilter import bit_set, may_hold

#: Words in a fingerprinted group, where the window has as many.
GROUP_WORDS = 5
#: Letters A-Z in lower case; other ASCII bytes than letters and digits part words.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)
_FOUND = "array<struct<window int, print long, at int, words array<long>>>"


def _fingerprints(words: list[list[bytes]], window: int, bits: np.ndarray | None) -> Iterator[tuple[int, dict]]:
    """(text, fingerprint) for each selected group of texts that have ``window`` words or more.

    A fingerprint carries the hashes of the words around it that its windows
    can reach, 0 beyond the text.
    """
    group = min(GROUP_WORDS, window)
    data = np.frombuffer(b"".join(b" ".join(w) + b" " for w in words), np.uint8)
    counts = np.array([len(w) for w in words])
    last = np.repeat(np.cumsum(counts), counts)
    first = last - np.repeat(counts, counts)
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    if len(starts) < window:
        return
    hashes = RangeHashes(data)
    prints = hashes.of(starts[: len(starts) - group + 1], ends[group - 1 :])
    n = len(starts) - window + 1
    best, at = prints[:n].copy(), np.arange(n)
    for lag in range(1, window - group + 1):
        lower = prints[lag : n + lag] <= best
        best[lower] = prints[lag : n + lag][lower]
        at[lower] = np.flatnonzero(lower) + lag
    at = np.unique(at[np.arange(n) + window <= last[:n]])
    if bits is not None:
        at = at[may_hold(bits, prints[at])]
    near = at[:, None] + np.arange(group - window, window)
    inside = (near >= first[at, None]) & (near < last[at, None])
    near = np.where(inside, near, 0)
    around = np.where(inside, hashes.of(starts[near], ends[near]) | np.uint64(1), np.uint64(0)).view(np.int64)
    text = np.repeat(np.arange(len(words)), counts)[at]
    for t, p, x, w in zip(text.tolist(), (at - first[at]).tolist(), prints[at].view(np.int64).tolist(), around.tolist()):
        yield t, {"window": window, "print": x, "at": p, "words": w}


def _scan(
    frames: Iterator[pd.DataFrame], window: int, windows: list[int] | None, bits: np.ndarray | None
) -> Iterator[pd.DataFrame]:
    """Word counts and fingerprints of texts; without ``windows``, for the one window size that fits each text."""
    for frame in frames:
        texts = frame.pop("text")
        counts, found = [], [[] for _ in texts]
        for first, part in slices((t or "").encode("utf-8", "replace") for t in texts):
            words = [t.translate(_WORD_BYTES).split() for t in part]
            counts += map(len, words)
            for size in windows or sorted({min(window, len(w)) for w in words} - {0}):
                chosen = [i for i, w in enumerate(words) if w and (len(w) >= size if windows else min(window, len(w)) == size)]
                for t, x in _fingerprints([words[i] for i in chosen], size, bits) if chosen else ():
                    found[first + chosen[t]].append(x)
        yield frame.assign(n_words=counts, found=found)


def benchmark_overlap(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text", window: int = 10
) -> DataFrame:
    """One row per row of ``docs``: (id, n_words, n_hit, items).

    Words are runs of letters and digits, A-Z in lower case; bytes beyond ASCII
    count as letters.  A window is ``window`` consecutive words of an item, or all
    words of a shorter item.  ``n_hit`` counts the document's words inside any
    occurrence of a window, ``items`` lists the ids of the items concerned,
    sorted as strings.  Null and empty texts have no words and match nothing;
    items without an id count for ``n_hit`` only.  Repeated rows each keep their
    row; other columns are ignored; an empty table on either side is fine.
    """
    item_rows = items.select(F.col(item_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    known = settled(
        item_rows.mapInPandas(partial(_scan, window=window, windows=None, bits=None), f"id string, n_words long, found {_FOUND}")
        .select("id", F.explode("found").alias("item")).select("id", "item.*")
    )
    windows = sorted(r["window"] for r in known.select("window").distinct().collect())
    scan = partial(_scan, window=window, windows=windows or [window], bits=bit_set(known, F.col("print")))
    scanned = settled(
        docs.select(F.col(id_col).cast("string").alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"))
        .mapInPandas(scan, f"id string, row long, n_words long, found {_FOUND}")
    )
    hits = scanned.select("row", F.explode("found").alias("doc")).select("row", "doc.*")
    items_of = known.select("window", "print", F.col("id").alias("item"), F.col("words").alias("item_words"))
    shared = F.expr(
        "transform(filter(sequence(0, size(words) - window), s -> forall(sequence(s, s + window - 1),"
        " i -> words[i] <> 0 and words[i] = item_words[i])), s -> at + s + window - size(words))"
    )
    spans = (
        hits.join(items_of, ["window", "print"])
        .select("row", "item", "window", F.explode(shared).alias("start"))
        .groupBy("row")
        .agg(
            F.collect_set("item").alias("items"),
            F.collect_set(F.struct("start", "window")).alias("spans"),
        )
        .select(
            "row", F.array_sort("items").alias("items"),
            F.expr("size(array_distinct(flatten(transform(spans, s -> sequence(s.start, s.start + s.window - 1)))))").alias("n_hit"),
        )
    )
    return scanned.select("id", "row", "n_words").join(spans, "row", "left").select(
        F.col("id").cast(docs.schema[id_col].dataType), "n_words",
        F.coalesce(F.col("n_hit"), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
