"""Near-duplicate groups by SimHash fingerprints a few bits apart.

Fingerprints within the bit limit are found by pigeonring filtering: cut into
``limit + 1`` segments laid on a ring, two such fingerprints have a segment from
which every chain of l consecutive segments differs in at most
l * limit / segments bits.  The first two links of that chain are the lookup key,
the longer chains prune the candidates, and the full distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.checkpoints import settled
from ticklake.llm.components import component_roots, spanning_stars

HASH_SEED = 42
#: Fingerprints of one lookup key that a task compares with each other.
BLOCK = 4096
#: Fingerprints that a lookup key may hold if they are spread evenly.
PER_KEY = 64
_BITS_AT_ONCE = 1 << 16
_PAIRS_AT_ONCE = 1 << 21


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    shingles = (joined[a:b] for a, b in spans)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _BITS_AT_ONCE):
        part = hashes[at : at + _BITS_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(id, fingerprint) of every row."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("id"), of(F.col(text_col).cast("string")).alias("fingerprint"))


def _segments(limit: int) -> list[tuple[int, int]]:
    """(first bit, width) of each of the limit + 1 segments."""
    cuts = [round(64 * i / (limit + 1)) for i in range(limit + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _ring_keys(limit: int, length: int) -> list[tuple[int, int]]:
    """(chain start, bits) of each lookup key over the first ``length`` segments of a chain.

    The first j + 1 segments may differ in j bits, so the first must agree, and of the
    halves of the j others at most j differ.  Each key leaves out one choice of
    halves that may differ.
    """
    keys, ring = [], _segments(limit)
    for k in range(len(ring)):
        (start, width), *others = (ring[(k + i) % len(ring)] for i in range(length))
        first, halves = ((1 << width) - 1) << start, []
        for j, (start, width) in enumerate(others, 1):
            low = ((1 << width // 2) - 1) << start
            halves += [(j, low), (j, ((1 << width) - 1) << start & ~low)]
        for kept in combinations(halves, len(others)):
            # As many halves are kept as left out, so the first j others keep j at least.
            if all(sum(at <= j for at, _ in kept) >= j for j in range(1, length)):
                keys.append((k, first | sum(bits for _, bits in kept)))
    return keys


def _key_length(fingerprints: int, limit: int) -> int:
    """How many segments lookup keys must cover to hold about ``PER_KEY`` of so many fingerprints, or fewer."""
    for length in range(min(2, limit + 1), limit + 1):
        if fingerprints <= PER_KEY << min(bits.bit_count() for _, bits in _ring_keys(limit, length)):
            return length
    return limit + 1


def _chains(limit: int) -> np.ndarray:
    """For each chain start, the bits of its first 2, 3, ... segments."""
    ring = _segments(limit)
    bits = [((1 << w) - 1) << s for s, w in ring]
    return np.array(
        [[sum(bits[(k + i) % len(ring)] for i in range(n)) for n in range(2, len(ring) + 1)] for k in range(len(ring))],
        dtype=np.uint64,
    )


def _linked(frames: Iterator[pd.DataFrame], limit: int, length: int) -> Iterator[pd.DataFrame]:
    """Links between the fingerprints of each bucket; rows arrive ordered by bucket."""
    chains, starts = _chains(limit), np.array([k for k, _ in _ring_keys(limit, length)])
    found: list[tuple[np.ndarray, np.ndarray]] = []

    def pairs(part: pd.DataFrame) -> None:
        prints = part["fingerprint"].to_numpy().view(np.uint64)
        start = starts[part["ring_key"].to_numpy()]
        bucket = part["bucket"].to_numpy()
        at, lag = np.arange(len(part)), 0
        while len(at):
            lag += 1
            at = at[at + lag < len(part)]
            at = at[bucket[at] == bucket[at + lag]]
            near, other = at, prints[at] ^ prints[at + lag]
            for n in range(chains.shape[1]):
                fits = np.bitwise_count(other & chains[start[near], n]) <= (n + 2) * limit // (limit + 1)
                near, other = near[fits], other[fits]
            if len(near):
                found.append((prints[near].view(np.int64), prints[near + lag].view(np.int64)))
            if sum(len(a) for a, _ in found) > _PAIRS_AT_ONCE:
                found[:] = [stars()]

    def stars() -> tuple[np.ndarray, np.ndarray]:
        return spanning_stars(*(np.concatenate(side) for side in zip(*found)))

    rest = None
    for frame in frames:
        rest = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        last = rest["bucket"].searchsorted(rest["bucket"].iloc[-1]) if len(rest) else 0
        pairs(rest[:last])
        rest = rest[last:].reset_index(drop=True)
    if rest is not None:
        pairs(rest)
    if found:
        a, b = stars()
        yield pd.DataFrame({"a": a, "b": b})


def links(prints: DataFrame, limit: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values at most ``limit`` bits apart.

    Every pair within the limit ends up connected, by itself or through others; a
    dense group yields one link per member and task, not one per pair.  A key
    shared by more than ``BLOCK`` fingerprints is dealt over pairs of blocks.
    """
    length = _key_length(prints.count(), limit)
    keys = [
        F.struct(
            F.lit(i).alias("ring_key"),
            F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(bits - (1 << 64) if bits >> 63 else bits))).alias("key"),
        )
        for i, (_, bits) in enumerate(_ring_keys(limit, length))
    ]
    keyed = prints.select("fingerprint", F.explode(F.array(*keys)).alias("k")).select("fingerprint", "k.*")
    large = keyed.groupBy("key").count().where(F.col("count") > BLOCK)
    blocks = large.select("key", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64(F.lit("block"), "fingerprint"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda b: b != F.col("own"))
    dealt = (
        keyed.join(blocks, "key", "left")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("long"))).otherwise(others)))
        .select(
            "fingerprint", "ring_key",
            F.when(F.col("blocks").isNull(), F.col("key"))
            .otherwise(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))).alias("bucket"),
        )
    )
    ordered = dealt.repartition("bucket").sortWithinPartitions("bucket")
    return ordered.mapInPandas(partial(_linked, limit=limit, length=length), "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, limit: int = 4
) -> DataFrame:
    """One row per row of ``docs``: (id, fingerprint long, group = smallest id of its group).

    Texts whose fingerprints differ in at most ``limit`` bits are linked, and a
    group is everything reachable over links.  Null texts and texts without words
    have fingerprint 0 and are linked like any other.  Repeated rows each keep
    their row.  A row without an id is grouped too; only a group without any id
    has a null ``group``.  Other columns of ``docs`` are ignored; an empty table
    gives an empty table.
    """
    marked = settled(fingerprints(docs, id_col, text_col, shingle_words))
    classes = marked.groupBy("fingerprint").agg(F.min("id").alias("first"))
    roots = settled(component_roots(links(classes, limit)))
    rooted = classes.join(roots, classes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("first").alias("group"))
    groups = rooted.join(least, "root").select("fingerprint", "group")
    return marked.join(groups, "fingerprint").select("id", "fingerprint", "group")
