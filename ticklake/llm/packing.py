"""Packing tokenised documents into training sequences of a fixed length.

Only the number of pieces of each length decides the plan: best-fit decreasing
runs over these counts, placing many equal pieces at once.  Pieces then take the
planned slots of their length by rank.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import cache
from string import punctuation
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ticklake.llm.checkpoints import settled
from ticklake.llm.ranks import ranked

#: Distinct words whose tokens a worker remembers.
_REMEMBERED = 150_000
_LONGEST_REMEMBERED = 40
#: Lower-case letters that need no normalising and that a vocabulary never parts.
_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"


class _WordTokens(dict):
    """The token ids (little-endian 32-bit) of words, each encoded when first asked for.

    Rare words outnumber all others, so words of plain letters go straight to the
    model, in the characters that the vocabulary has for their bytes.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.written = {ord(c): tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in _LETTERS}
        self.letters = frozenset(_LETTERS)

    def __missing__(self, word: str) -> bytes:
        stem, low = word.rstrip(punctuation), word.lower()
        if self.letters.issuperset(low):
            ids = _as_bytes(t.id for t in self.tokenizer.model.tokenize(low.translate(self.written)))
        elif len(stem) < len(word) and stem[-1:].isalnum() and "<|" not in word:
            ids = self[stem] + self[word[len(stem) :]]
        else:
            ids = self.encoded(word)
        if len(word) <= _LONGEST_REMEMBERED:
            self[word] = ids
        return ids

    def encoded(self, text: str) -> bytes:
        return _as_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)


def _as_bytes(ids: Iterable[int]) -> bytes:
    return array("I", ids).tobytes()


@cache
def _word_tokens(path: str) -> _WordTokens:
    return _WordTokens(Tokenizer.from_file(path))


def token_ids(text: str, path: str, drops_blanks: bool) -> bytes:
    """The ids of ``text`` as little-endian 32-bit numbers.

    ``drops_blanks`` says that the vocabulary lower-cases and ignores white space,
    so that the tokens of a text are those of its words, one after the other.
    """
    words = _word_tokens(path)
    if not drops_blanks:
        return words.encoded(text)
    if len(words) > _REMEMBERED:
        words.clear()
    if "<|" not in text:  # else it may hold a special token, which has a case
        text = text.lower() if text.isascii() else text.encode("utf-8", "replace").lower().decode()
    return b"".join(map(words.__getitem__, text.replace("\n", " ").split(" ")))


def pieces(docs: DataFrame, id_col: str, text_col: str, path: str, capacity: int, drops_blanks: bool, end_id: int) -> DataFrame:
    """(id, row, piece, start, length, ids_crc32) of every piece; ``row`` tells rows apart."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        end, width = np.uint32(end_id).tobytes(), 4 * capacity
        for frame in frames:
            rows = []
            for key, row, text in zip(frame["id"], frame["row"], frame["text"]):
                ids = token_ids(text or "", path, drops_blanks) + end
                for k, at in enumerate(range(0, len(ids), width)):
                    part = ids[at : at + width]
                    rows.append((key, row, k, at // 4, len(part) // 4, crc32(part)))
            yield pd.DataFrame(rows, columns=["id", "row", "piece", "start", "length", "ids_crc32"])

    return docs.select(
        F.col(id_col).cast("string").alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text")
    ).mapInPandas(cut, "id string, row long, piece int, start long, length long, ids_crc32 long")


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Slots for ``counts[length]`` pieces of each length, longest first, each in the fullest sequence with room.

    Returns (length, first rank, first sequence, pieces in each sequence, offset)
    for runs of ranks that fill sequences alike.
    """
    open_by_room: dict[int, list[tuple[int, int]]] = {}
    rooms: list[int] = []
    plan, sequences = [], 0

    def put(room: int, first: int, many: int) -> None:
        if room and many:
            if room not in open_by_room:
                insort(rooms, room)
            open_by_room.setdefault(room, []).append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            k = bisect_left(rooms, length)
            if k == len(rooms):
                many = -(-left // (capacity // length))
                put(capacity, sequences, many)
                sequences += many
                continue
            room = rooms[k]
            first, many = open_by_room[room].pop()
            if not open_by_room[room]:
                del open_by_room[room], rooms[k]
            each = min(room // length, left)
            filled = min(many, left // each)
            plan.append((length, rank, first, each, capacity - room))
            put(room, first + filled, many - filled)
            put(room - each * length, first, filled)
            rank += each * filled
            left -= each * filled
    return plan


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    drops_blanks: bool = False,
    end_id: int = 0,
) -> DataFrame:
    """One row per piece: (id, piece, start, length, ids_crc32, sequence_id, offset).

    A document is its tokens and then ``end_id``; a null text counts as empty, so it
    has one token.  Documents longer than ``capacity`` are cut into full pieces and a
    rest; all others stay whole.  Pieces of a sequence fill it from offset 0 without
    gaps.  Repeated rows and rows without an id are packed like any other; other
    columns are ignored; an empty table gives an empty table.  ``tokenizer_path``
    must be readable on every executor.
    """
    cut = settled(pieces(docs, id_col, text_col, tokenizer_path, capacity, drops_blanks, end_id))
    counts = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}
    plan = np.array(sorted(best_fit_plan(counts, capacity)) or [(0, 0, 0, 1, 0)], np.int64)
    most = 1 + max(counts.values(), default=0)
    runs = plan[:, 0] * most + plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def slot(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(runs, length * most + rank, "right") - 1
        _, first, sequence, each, offset = plan[at].T
        place = rank.to_numpy() - first
        return pd.DataFrame({"sequence_id": sequence + place // each, "offset": offset + place % each * length.to_numpy()})

    return (
        ranked(cut, ["length"], ["row", "piece"])
        .withColumn("slot", slot("length", "rank"))
        .select(F.col("id").cast(docs.schema[id_col].dataType), "piece", "start", "length", "ids_crc32", "slot.*")
    )
