"""Groups of documents whose sets of word shingles overlap, by a tree over count vectors.

Every distinct set becomes a point: its shingles are hashed into groups, more of them
for larger sets, and the point's coordinates say how many fall into each.  Two sets
share at most the sum of the lesser coordinates.  A tree of boxes over the points applies this bound to
whole boxes first, then to points, so that most pairs are never looked at.

Work is dealt by content: two sets that are similar enough share one of the few
shingles that come first in a fixed order, so points meet where they share such a
shingle.  Sets whose points survive the bound form neighbourhoods, in which the
exact overlap decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.byte_hash import RangeHashes, mixed, slices
from ticklake.llm.checkpoints import settled
from ticklake.llm.components import component_roots, spanning_stars
from ticklake.llm.prefilter import only_held

#: Coordinates of a point, by the least size of set that has so many.
COUNTED = {0: 64, 1024: 256, 4096: 1024}
#: Cells in which shingles are counted to tell common ones; each has a level from 0 to 15.
CELLS = 1 << 20
#: Points that share a shingle, and shingles of a neighbourhood, that one task compares at a time.
BLOCK_POINTS, BLOCK_SHINGLES = 2048, 1 << 20
#: Shingles that a set counts for in a block on top of its own, so that a block holds few sets.
_PER_SET = 1024
_FANOUT = 8
_COUNTS_AT_ONCE = 1 << 21
_COLUMNS_AT_ONCE = 4096


def shingle_sets(texts: Iterable[str | None], width: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's ``width``-word shingles.

    A text of fewer words is one shingle; one without words has none.
    """
    for _, part in slices((t or "").encode("utf-8", "replace") for t in texts):
        words = [t.lower().split() for t in part]
        counts = np.array([len(w) for w in words])
        last = np.cumsum(counts)
        data = np.frombuffer(b"".join(b" ".join(w) + b" " for w in words if w), np.uint8)
        ends = np.flatnonzero(data == 32)
        begins = np.append(0, ends + 1)[: len(ends)]
        taken = np.maximum(counts - width + 1, np.minimum(counts, 1))
        stop = np.cumsum(taken)
        word = np.arange(taken.sum()) + np.repeat(last - counts - stop + taken, taken)
        to = np.minimum(word + width, np.repeat(last, taken)) - 1
        hashes = RangeHashes(data).of(begins[word], ends[to])
        for a, b in zip((stop - taken).tolist(), stop.tolist()):
            yield np.unique(hashes[a:b])


def _common_levels(texts: DataFrame, width: int) -> np.ndarray:
    """How common the shingles of each cell are, as half the bit length of their count.

    A part of the table reports the cells that are far fuller than its average, where
    shingles common in the whole table lie; the others have level 0.  Levels only
    decide which shingles are looked up, never which sets are linked.
    """

    def cells(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(CELLS, np.int64)
        for frame in frames:
            for hashes in shingle_sets(frame["text"], width):
                np.add.at(counts, hashes % np.uint64(CELLS), 1)
        filled = np.flatnonzero(counts > 1 + 4 * counts.mean())
        yield pd.DataFrame({"cell": filled, "count": counts[filled]})

    counts = texts.mapInPandas(cells, "cell int, count long").groupBy("cell").agg(F.sum("count").alias("count"))
    level = F.least(F.ceil(F.log2(F.col("count") + 1) / 2), F.lit(15))
    # eight levels to a number, so that little travels to Spark's driver
    packed = counts.select(F.expr("cell div 8").alias("word"), F.expr("cell % 8").alias("at"), level.cast("long").alias("level"))
    held = packed.groupBy("word").agg(F.sum(F.expr("level * cast(pow(16, at) as long)")).alias("bits")).toPandas()
    words = np.zeros(CELLS // 8, "<u4")
    words[held["word"].to_numpy(np.int64)] = held["bits"].to_numpy(np.int64)
    halves = words.view(np.uint8)
    return np.stack([halves & 15, halves >> 4], axis=1).ravel()


def _grouped(hashes: np.ndarray, percent: int) -> list[dict]:
    """The point of a set, and a second one where a similar set could be large enough for more coordinates.

    Coordinates end at 255, so that each is one byte.
    """
    widths = [max(c for least, c in COUNTED.items() if n >= least) for n in (len(hashes), 100 * len(hashes) // percent)]
    groups = (hashes >> np.uint64(40)).astype(np.int64)
    return [{"width": w, "counts": np.bincount(groups % w, minlength=w).clip(max=255).astype("u1").tobytes()} for w in sorted(set(widths))]


def _points(width: int, percent: int, levels: np.ndarray) -> Callable:
    """A function of texts: the set's size, a hash of all of it, its points and the shingles to look up."""

    @F.pandas_udf("size int, set long, points array<struct<width int, counts binary>>, keys array<long>")
    def points(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for hashes in shingle_sets(texts, width):
            n = len(hashes)
            common = levels[(hashes % np.uint64(CELLS)).astype(np.int64)]
            # similar sets share at least this part of either, so the shingles beyond it cannot all differ
            looked_up = n - -(-percent * n // 100) + 1 if n else 0
            keys = hashes[np.lexsort((hashes, common))[:looked_up]]
            whole = mixed(np.array([mixed(hashes).sum() + np.uint64(n)], np.uint64)).view(np.int64)[0]
            rows.append((n, whole, _grouped(hashes, percent), keys.view(np.int64)))
        return pd.DataFrame(rows, columns=["size", "set", "points", "keys"])

    return points


def _dealt(rows: DataFrame, group: str, item: str, weight: str, most: int) -> DataFrame:
    """``rows`` with ``bucket``: all pairs of a group's items meet in a bucket of about twice ``most`` in weight.

    Larger groups are cut into blocks, and each block meets every other one.
    """
    large = rows.groupBy(group).agg(F.sum(weight).alias("all")).where(F.col("all") > 2 * most)
    blocks = large.select(group, F.ceil(F.col("all") / most).alias("blocks"))
    own = F.pmod(F.xxhash64(F.lit("block"), item), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda b: b != F.col("own"))
    whole = F.col("blocks").isNull()
    return (
        rows.join(blocks, group, "left").withColumn("own", own)
        .withColumn("other", F.explode(F.when(whole, F.array(F.lit(0).cast("long"))).otherwise(others)))
        .withColumn("bucket", F.when(whole, F.xxhash64(group)).otherwise(F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other"))))
        .drop("blocks", "own", "other", group)
    )


def surviving_pairs(bucket: np.ndarray, size: np.ndarray, counts: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of points of one bucket that may reach ``percent``, from the root of the tree to its leaves.

    Points are sorted by bucket and size; a box covers ``_FANOUT`` neighbours of the level below.
    What a point's coordinates leave out of its size could all be shared as well.
    """
    levels = [(bucket, bucket, size, size, counts, size - counts.sum(axis=1, dtype=np.int64))]
    while len(levels[-1][0]) > 1:
        low, high, least, most, upper, left_out = levels[-1]
        at = np.arange(0, len(low), _FANOUT)
        levels.append(
            (low[at], np.maximum.reduceat(high, at), np.minimum.reduceat(least, at), np.maximum.reduceat(most, at),
             np.maximum.reduceat(upper, at), np.maximum.reduceat(left_out, at))
        )
    at_once = _COUNTS_AT_ONCE // counts.shape[1]
    todo = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while todo:
        level, a, b = todo.pop()
        low, high, least, most, upper, left_out = levels[level]
        meet = (low[b] <= high[a]) & (100 * most[a] >= percent * least[b]) & (100 * most[b] >= percent * least[a])
        if not level:
            meet &= a < b
        a, b = a[meet], b[meet]
        if len(a) > at_once:
            todo += [(level, a[i : i + at_once], b[i : i + at_once]) for i in range(0, len(a), at_once)]
            continue
        shared = np.minimum(upper[a], upper[b]).sum(axis=1, dtype=np.int64) + np.minimum(left_out[a], left_out[b])
        near = (100 + percent) * shared >= percent * (least[a] + least[b])
        a, b = a[near], b[near]
        if not level:
            yield a, b
        elif len(a):
            child, n = np.arange(_FANOUT), len(levels[level - 1][0])
            left = np.broadcast_to((a[:, None] * _FANOUT + child)[:, :, None], (len(a), _FANOUT, _FANOUT)).ravel()
            right = np.broadcast_to((b[:, None] * _FANOUT + child)[:, None, :], (len(b), _FANOUT, _FANOUT)).ravel()
            inside = (left <= right) & (right < n)
            todo.append((level - 1, left[inside], right[inside]))


def _by_bucket(frames: Iterator[pd.DataFrame], enough: int) -> Iterator[pd.DataFrame]:
    """Runs of whole buckets of rows that arrive ordered by bucket, of ``enough`` rows where there are as many."""
    rest: list[pd.DataFrame] = []
    for frame in frames:
        rest.append(frame)
        if sum(map(len, rest)) >= enough:
            rows = pd.concat(rest, ignore_index=True)
            last = rows["bucket"].searchsorted(rows["bucket"].iloc[-1])
            if last:
                yield rows[:last]
            rest = [rows[last:]]
    if rest:
        yield pd.concat(rest, ignore_index=True)


def _star_rows(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    return spanning_stars(*(np.concatenate(side) for side in zip(*found)))


def _near_points(percent: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def near(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _by_bucket(frames, 1 << 14):
            found = []
            for width, part in rows.groupby("width"):
                name, counts = part["set"].to_numpy(), np.frombuffer(b"".join(part["counts"]), "u1").reshape(-1, width)
                for a, b in surviving_pairs(part["bucket"].to_numpy(), part["size"].to_numpy(np.int64), counts, percent):
                    found.append((name[a], name[b]))
                    if sum(len(a) for a, _ in found) > 1 << 20:
                        found = [_star_rows(found)]
            if found:
                a, b = _star_rows(found)
                yield pd.DataFrame({"a": a, "b": b})

    return near


def linked_sets(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets of hashes with 100 * intersection >= ``percent`` * union."""
    sizes = np.array([len(s) for s in sets])
    held, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = times > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(shared.sum()), _COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, [first, first + _COLUMNS_AT_ONCE])
        has = np.zeros((len(sets), _COLUMNS_AT_ONCE), np.float32)
        has[row[a:b], column[a:b] - first] = 1
        common += has @ has.T
    both = common.astype(np.int64)
    return np.nonzero(np.triu(100 * both >= percent * (sizes[:, None] + sizes - both), 1))


def _links(width: int, percent: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _by_bucket(frames, 1):
            for _, part in rows.groupby("bucket"):
                name = part["set"].to_numpy()
                a, b = linked_sets(list(shingle_sets(part["text"], width)), percent)
                if len(a):
                    a, b = spanning_stars(name[a], name[b])
                    yield pd.DataFrame({"a": a, "b": b})

    return links


def similar_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per row of ``docs``: (id, n_shingles, group = smallest id of its group).

    Words are separated by ASCII white space, A-Z in lower case.  Two texts are linked
    if 100 * intersection >= ``percent`` * union of their sets of ``shingle_words``-word
    shingles; a text of fewer words is one shingle.  A group is everything reachable
    over links.  Null texts and texts without words have no shingles and are linked
    with nothing, not even each other.  Repeated rows each keep their row.  Rows without
    an id have a null group and link nothing.  Other columns are ignored; an empty
    table gives an empty table.

    Sets and shingles are told apart by 64-bit hashes.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    points = _points(shingle_words, percent, _common_levels(rows.select("text"), shingle_words))
    marked = settled(rows.select("id", F.xxhash64("text").alias("print"), points("text").alias("p")).select("id", "print", "p.*"))
    classes = settled(
        marked.where("size > 0 and id is not null").groupBy("set")
        .agg(F.min(F.struct("id", "print")).alias("first"), *(F.first(c).alias(c) for c in ("size", "points", "keys")))
    )
    keyed = classes.select("set", "size", F.explode("keys").alias("key"))
    repeated = settled(keyed.groupBy("key").count().where("count > 1").select("key"))
    together = settled(only_held(keyed, "key", repeated, "key").join(repeated, "key"))
    # of all shingles that the same sets look up, one brings these sets together, unless they are two of unlike size
    members = together.groupBy("key").agg(F.count("*").alias("sets"), F.bit_xor("set").alias("members"), F.min("size").alias("least"), F.max("size").alias("most"))
    fitting = members.where((F.col("sets") > 2) | (100 * F.col("least") >= percent * F.col("most")))
    chosen = fitting.groupBy("sets", "members").agg(F.min("key").alias("key")).select("key")
    meeting = _dealt(settled(together.drop("size").join(chosen, "key").withColumn("weight", F.lit(1))), "key", "set", "weight", BLOCK_POINTS)
    points_of = only_held(classes.select("set", "size", "points"), "set", together, "set").select("set", "size", F.explode("points").alias("p"))
    pointed = meeting.join(points_of, "set").select("set", "size", "p.*", F.xxhash64("bucket", "p.width").alias("bucket"))
    near = pointed.repartition("bucket").sortWithinPartitions("bucket", "size").mapInPandas(_near_points(percent), "a long, b long")
    neighbourhoods = settled(component_roots(near))

    members = classes.join(neighbourhoods, classes["set"] == neighbourhoods["node"]).select("first.*", "set", "root", (F.col("size") + _PER_SET).alias("weight"))
    members = settled(members)
    dealt = _dealt(members, "root", "set", "weight", BLOCK_SHINGLES)
    near_texts = only_held(rows.withColumn("print", F.xxhash64("text")), "print", members, "print")
    texts = near_texts.join(dealt, ["id", "print"]).select("bucket", "set", "text").repartition("bucket").dropDuplicates(["bucket", "set"])
    links = texts.sortWithinPartitions("bucket").mapInPandas(_links(shingle_words, percent), "a long, b long")
    roots = settled(component_roots(links))

    rooted = classes.join(roots, classes["set"] == roots["node"], "left").select("set", "first.id", F.coalesce("root", "set").alias("root"))
    groups = rooted.join(rooted.groupBy("root").agg(F.min("id").alias("group")), "root").select("set", "group")
    return marked.join(groups, "set", "left").select(
        "id", F.col("size").cast("long").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.when(F.col("size") > 0, F.col("group")).otherwise(F.col("id"))).alias("group"),
    )
