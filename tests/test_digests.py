import random
from collections import Counter

from ticklake.operators import digests
from ticklake.sinks.stores import CELL_SCHEMA


def _differing(left, right):
    """Level, range and counts where the two lists of cells differ, cell by cell."""
    out = set()
    for level, width in enumerate([6, 14, None], 1):
        sides = [Counter(), Counter()]
        for side, cells in zip(sides, (left, right)):
            side.update(c[0][:width] for c in cells)
        for key in {c[0][:width] for c in set(left) ^ set(right)}:
            out.add((level, key, sides[0][key], sides[1][key]))
    return out


def test_differing_ranges_equal_cell_by_cell(spark):
    rng = random.Random(1)
    cells = [(f"{i % 7:06d}{i % 40:08d}{i:06d}", "data", q, str(i).encode()) for i in range(400) for q in ("raw", "note")[: 1 + i % 2]]
    cells += [("abc", "data", "raw", b"short key"), ("abc", "data", "note", None), ("", "data", "raw", b"")]
    copy = [c for c in cells if rng.random() > 0.01]
    copy[3] = (*copy[3][:3], b"changed")
    copy.append(("new", "data", "raw", b"x"))
    for left, right in ((cells, copy), (copy, cells), (cells, cells), (cells, [])):
        a, b = (spark.createDataFrame(rows, CELL_SCHEMA) for rows in (left, right))
        got = digests.differing_ranges(a, b, digests.range_digests(a), digests.range_digests(b)).collect()
        assert len(got) == len(set(got)) and set(map(tuple, got)) == _differing(left, right)
