"""Removing long byte strings that occur more than once in a collection of texts.

Every window of ``length`` bytes has an anchor: the place in it where a group of
``length // 4`` bytes has the smallest hash.  Equal windows have equal anchors, so
only suffixes that start at anchors are sorted, not one for every byte.

Successive windows with one anchor form a run.  Runs whose whole text occurs again
are repeated throughout.  What is left are runs that share their anchor's bytes with
others but differ further out.  Their suffixes are sorted where they lie, front-coded,
exchanged and merged; how much neighbours share tells which windows are equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.llm.byte_hash import RangeHashes, mixed, slices
from ticklake.llm.checkpoints import settled
from ticklake.llm.hot_keys import hot_keys, join_spread
from ticklake.llm.prefilter import bit_set, may_hold
from ticklake.llm.suffix_merge import front_coded, merged

#: Different runs around one anchor text beyond which their windows are counted instead of merged.
MERGED_RUNS = 20_000
#: Suffixes that one merge task gets on average.
_TASK_RUNS = 10_000
#: Suffixes that are sorted together before the exchange.  Fewer would leave each merge task many short lists.
_BLOCK_RUNS = 20_000


class Runs:
    """The runs of texts, as arrays: text, anchor, first and last window start, and hashes of the anchor's bytes and of the whole run."""

    def __init__(self, texts: list[bytes], length: int):
        group = length // 4
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.starts = np.cumsum([0, *map(len, texts)])
        self.hashes = RangeHashes(self.data)
        grams = self.hashes.windows(group)
        lowest = grams & np.uint64(0xFFFFFFFF << 32) | np.arange(len(grams), dtype=np.uint64)
        width, step = length - group + 1, 1
        while 2 * step <= width:
            lowest, step = np.minimum(lowest[:-step], lowest[step:]), 2 * step
        if width > step:
            lowest = np.minimum(lowest[: step - width], lowest[width - step :])
        anchor = lowest.astype(np.uint32)  # the lower half of the bits is the place
        inside = np.ones(len(anchor), bool)
        for end in self.starts[1:]:
            inside[max(0, end - length + 1) : end] = False
        new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1]))[: len(anchor)])
        last = np.append(new[1:], len(anchor)) - 1
        kept = inside[new]
        self.first, self.last = new[kept], last[kept]
        self.anchor = anchor[self.first].astype(np.int64)
        self.text = np.searchsorted(self.starts, self.first, side="right") - 1
        self.of_anchor = grams[self.anchor].view(np.int64)
        self.of_run = self.hashes.of(self.first, self.last + length).view(np.int64)


def _slices(frame: pd.DataFrame, length: int) -> Iterator[tuple[pd.DataFrame, Runs]]:
    """The rows of ``frame`` in small slices, with the runs of their texts."""
    for first, part in slices(t.encode("utf-8", "replace") for t in frame["text"]):
        yield frame.iloc[first : first + len(part)], Runs(part, length)


def _find_runs(frames: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for rows, runs in _slices(frame, length):
            found = pd.DataFrame({"text": rows["key"].to_numpy()[runs.text], "anchor": runs.of_anchor, "run": runs.of_run})
            yield found.groupby(["text", "anchor", "run"], sort=False).size().reset_index(name="times")


def _wanted(frames: Iterator[pd.DataFrame], length: int) -> Iterator[tuple[Runs, np.ndarray, pd.DataFrame]]:
    """Where the runs listed beside each text lie, and for each its text's key and whether it is ``single``."""
    for frame in frames:
        for rows, runs in _slices(frame.drop_duplicates("key"), length):
            asked = pd.DataFrame({
                "text": np.repeat(np.arange(len(rows)), rows["run"].map(len)),
                "run": np.concatenate(rows["run"].tolist()),
                "single": np.concatenate(rows["single"].tolist()),
            })
            here = pd.DataFrame({"text": runs.text, "run": runs.of_run, "at": np.arange(len(runs.text))})
            both = asked.merge(here.drop_duplicates(["text", "run"]), on=["text", "run"])
            both["key"] = rows["key"].to_numpy()[both["text"]]
            yield runs, both.pop("at").to_numpy(), both


def _sorted_runs(frames: Iterator[pd.DataFrame], length: int, tasks: int) -> Iterator[pd.DataFrame]:
    """Sorted, front-coded suffixes from anchors on, one row for each merge task and block of suffixes."""
    block, size = [], 0
    for runs, at, rows in _wanted(frames, length):
        data = runs.data.tobytes()
        rows["suffix"] = [data[a:b] for a, b in zip(runs.anchor[at], runs.last[at] + length)]
        rows["before"] = [data[a:b] for a, b in zip(runs.first[at], runs.anchor[at])]
        rows["least"] = runs.anchor[at] - runs.last[at]
        rows["task"] = runs.of_anchor[at] % tasks
        block.append(rows)
        size += len(rows)
        if size >= _BLOCK_RUNS:
            yield _front_coded_by_task(pd.concat(block, ignore_index=True))
            block, size = [], 0
    if size:
        yield _front_coded_by_task(pd.concat(block, ignore_index=True))


def _front_coded_by_task(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("suffix").sort_values("task", kind="stable")
    task, suffixes = rows["task"].to_numpy(), rows["suffix"].tolist()
    edges = np.flatnonzero(np.diff(task, prepend=-1, append=-1))
    parts = list(zip(edges, edges[1:]))
    shared, rests = zip(*(front_coded(suffixes[a:b]) for a, b in parts))
    columns = {c: rows[c].tolist() for c in ("before", "least", "key", "run", "single")}
    return pd.DataFrame({"task": task[edges[:-1]], "shared": shared, "rests": rests} | {c: [v[a:b] for a, b in parts] for c, v in columns.items()})


def _merge(task: pd.DataFrame, length: int) -> pd.DataFrame:
    """The repeated windows of the ``single`` runs, by their distance to the anchor."""
    shared, order, taken = [], [], [0] * len(task)
    for n, source, _ in merged(list(zip(task["shared"], task["rests"]))):
        shared.append(n)
        order.append((source, taken[source]))
        taken[source] += 1

    def column(name: str) -> list:
        values = task[name].tolist()
        return [values[source][k] for source, k in order]

    before, least, shared = column("before"), np.array(column("least")), np.array(shared)
    ends = np.cumsum([len(b) for b in before])
    most = np.diff(ends, prepend=0)
    hashes = RangeHashes(np.frombuffer(b"".join(before), np.uint8))
    again = np.zeros((len(order), most.max() + 1), bool)
    for distance in range(again.shape[1]):
        # neighbours that share the window's bytes from the anchor on form a block
        same = shared >= length - distance
        near = np.flatnonzero((same | np.append(same[1:], False)) & (least <= distance) & (distance <= most))
        block = np.cumsum(~same)[near].astype(np.uint64)
        window = mixed(hashes.of(ends[near] - distance, ends[near]) + mixed(block))
        _, which, count = np.unique(window, return_inverse=True, return_counts=True)
        again[near, distance] = count[which] > 1
    found = np.flatnonzero(np.array(column("single")) & again.any(axis=1))
    keys, runs = np.array(column("key")), np.array(column("run"))
    return pd.DataFrame({"key": keys[found], "run": runs[found], "windows": pd.Series([np.flatnonzero(a) for a in again[found]], dtype=object)})


def _window_hashes(frames: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    for runs, at, rows in _wanted(frames, length):
        size = runs.last[at] - runs.first[at] + 1
        each = np.repeat(np.arange(len(at)), size)
        start = runs.first[at][each] + np.arange(len(each)) - np.repeat(np.cumsum(size) - size, size)
        picked = {c: rows[c].to_numpy()[each] for c in ("key", "run", "single")}
        yield pd.DataFrame(picked | {"distance": runs.anchor[at][each] - start, "window": runs.hashes.of(start, start + length).view(np.int64)})


def _cut(texts: list[bytes], names: pd.Series, windows: pd.Series, length: int) -> Iterator[tuple[list[list[int]], bytes]]:
    """For each text the stretches covered by repeated windows of its runs ``names``, and the bytes outside them."""
    runs = Runs(texts, length)
    asked = pd.DataFrame({"text": np.repeat(np.arange(len(texts)), names.map(len)), "run": np.concatenate(names.tolist()).astype(np.int64)})
    asked["windows"] = pd.Series([w for of_text in windows for w in of_text], dtype=object)
    both = pd.DataFrame({"text": runs.text, "run": runs.of_run, "at": np.arange(len(runs.text))}).merge(asked, on=["text", "run"])
    at, repeated = both["at"].to_numpy(), both["windows"].tolist()
    whole = np.array([w is None for w in repeated], bool)
    some = [w for w in repeated if w is not None]
    starts = np.repeat(runs.anchor[at[~whole]], [len(w) for w in some]) - np.concatenate([np.empty(0, np.int64), *some])
    edge = np.zeros(len(runs.data) + 1, np.int64)
    np.add.at(edge, np.append(runs.first[at[whole]], starts), 1)
    np.add.at(edge, np.append(runs.last[at[whole]], starts) + length, -1)
    gone = np.cumsum(edge) > 0
    for text, a, b in zip(texts, runs.starts, runs.starts[1:]):
        here = gone[a:b]
        ends = np.flatnonzero(np.diff(here, prepend=False, append=False))
        yield ends.reshape(-1, 2).tolist(), runs.data[a:b][~here].tobytes() if len(ends) else text


def _may_be_in(known: DataFrame, key: str) -> Column:
    """False for rows whose ``key`` is certainly not in ``known``."""
    bits = bit_set(known, F.col(key))

    @F.pandas_udf("boolean")
    def held(keys: pd.Series) -> pd.Series:
        return pd.Series(may_hold(bits, keys.to_numpy().view(np.uint64)))

    return held(key)


def remove_repeated_spans(docs: DataFrame, text_col: str = "text", length: int = 400) -> DataFrame:
    """``docs`` with (spans, kept) beside its columns.

    Texts are taken as UTF-8 bytes.  Every byte covered by a string of ``length``
    bytes that also starts elsewhere, in the same or another text, is removed; the
    first occurrence is no exception.  ``spans`` lists the maximal removed stretches
    as [start, end] and ``kept`` (binary) is the rest.  Null, empty and short texts have
    nothing to remove; ``kept`` is empty for null.  Copies of a text and repeated rows
    count as occurrences of each other.  Texts are told apart by a 64-bit hash.  Columns
    of ``docs`` named ``spans`` or ``kept`` are replaced; an empty table gives an empty
    table.
    """
    columns = [F.col(f"doc.`{c}`").alias(c) for c in docs.columns if c.lower() not in ("spans", "kept")]
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    rows = docs.select(F.struct("*").alias("doc"), text.alias("text"), F.xxhash64(text).alias("key"))
    long = rows.where(F.octet_length("text") >= length).select("key", "text")

    runs = long.mapInPandas(partial(_find_runs, length=length), "text long, anchor long, run long, times long")
    anchors = settled(runs.groupBy("anchor").agg(F.sum("times").alias("n")).where("n > 1"))
    shared = settled(join_spread(runs, anchors.select("anchor"), ["anchor"], hot_keys(anchors, "anchor", "n"), F.col("text")))
    kinds = settled(shared.groupBy("anchor", "run").agg(F.sum("times").alias("n"), F.min("text").alias("key")))
    again = kinds.where("n > 1")
    whole = join_spread(shared, again.select("anchor", "run"), ["anchor", "run"], hot_keys(again, "run", "n"), F.col("text")).select(
        F.col("text").alias("key"), "run", F.lit(None).cast("array<int>").alias("windows")
    )
    several = settled(kinds.groupBy("anchor").count().where("count > 1"))
    differing = settled(
        join_spread(kinds, several, ["anchor"], hot_keys(several, "anchor", "count"), F.col("run")).select("key", "run", (F.col("n") == 1).alias("single"), (F.col("count") > MERGED_RUNS).alias("many"))
    )

    def with_texts(wanted: DataFrame) -> DataFrame:
        listed = wanted.groupBy("key").agg(F.collect_list(F.struct("run", "single")).alias("of"))
        return long.where(_may_be_in(wanted, "key")).join(listed, "key").select("key", "text", "of.run", "of.single")

    tasks = max(1, ceil(differing.count() / _TASK_RUNS))
    suffixes = with_texts(differing.where("not many")).mapInPandas(
        partial(_sorted_runs, length=length, tasks=tasks),
        "task long, shared array<int>, rests array<binary>, before array<binary>, least array<int>,"
        " key array<long>, run array<long>, single array<boolean>",
    )
    compared = suffixes.groupBy("task").applyInPandas(lambda task: _merge(task, length), "key long, run long, windows array<int>")
    counted = with_texts(differing.where("many")).mapInPandas(
        partial(_window_hashes, length=length), "key long, run long, single boolean, distance int, window long"
    )
    repeated = counted.groupBy("window").count().where("count > 1").select("window")
    in_large = counted.where("single").join(repeated, "window").groupBy("key", "run").agg(F.collect_set("distance").alias("windows"))

    found = settled(whole.unionByName(compared).unionByName(in_large).groupBy("key").agg(F.collect_set(F.struct("run", "windows")).alias("of")))

    @F.pandas_udf("spans array<array<long>>, kept binary")
    def cut(texts: pd.Series, names: pd.Series, windows: pd.Series) -> pd.DataFrame:
        parts = slices(t.encode("utf-8", "replace") for t in texts)
        rows = [row for n, part in parts for row in _cut(part, names.iloc[n : n + len(part)], windows.iloc[n : n + len(part)], length)]
        return pd.DataFrame(rows, columns=["spans", "kept"])

    affected = _may_be_in(found, "key")
    whole_texts = F.struct(F.array().cast("array<array<long>>").alias("spans"), F.col("text").cast("binary").alias("kept"))
    copies = hot_keys(settled(long.groupBy("key").count().where("count > 1")), "key", "count")
    changed = join_spread(rows.where(affected), found, ["key"], copies, F.monotonically_increasing_id(), "left").select(
        "doc", F.when(F.col("of").isNull(), whole_texts).otherwise(cut("text", F.coalesce("of.run", F.array().cast("array<long>")), F.coalesce("of.windows", F.array().cast("array<array<int>>")))).alias("cut")
    )
    return changed.union(rows.where(~affected).select("doc", whole_texts)).select(*columns, "cut.spans", "cut.kept")
