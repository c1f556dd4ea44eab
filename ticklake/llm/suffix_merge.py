"""Merging sorted runs of strings without comparing a known common prefix again."""

from __future__ import annotations

from collections.abc import Iterator, Sequence


def common_prefix(a: bytes, b: bytes, at: int = 0) -> int:
    """The length of the longest common prefix, ``at`` bytes of which are known."""
    end = min(len(a), len(b))
    while at < end:
        x, y = a[at : min(end, at + 64)], b[at : min(end, at + 64)]
        if x != y:
            return at + len(x) - ((int.from_bytes(x) ^ int.from_bytes(y)).bit_length() + 7) // 8
        at += len(x)
    return end


def front_coded(strings: Sequence[bytes]) -> tuple[list[int], list[bytes]]:
    """For sorted ``strings``, the length each shares with the one before, and its rest."""
    shared = [0, *map(common_prefix, strings, strings[1:])][: len(strings)]
    return shared, [s[n:] for s, n in zip(strings, shared)]


def _decoded(shared: Sequence[int], rests: Sequence[bytes]) -> Iterator[tuple[int, bytes]]:
    last = b""
    for n, rest in zip(shared, rests):
        last = last[:n] + rest
        yield n, last


def merged(runs: Sequence[tuple[Sequence[int], Sequence[bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """(prefix shared with the string before, run, string) of front-coded ``runs``, in order.

    A loser tree holds the next string of every run.  Each knows how much it shares
    with the last winner: the one that shares more comes first, and only equals are
    compared, from there on.
    """
    sources = [_decoded(*run) for run in runs]
    size = 1 << max(0, len(sources) - 1).bit_length()
    end = (-1, b"")
    heads = [next(s, end) for s in sources] + [end] * (size - len(sources))
    shared, strings = [n for n, _ in heads], [s for _, s in heads]

    def loses(a: int, b: int) -> bool:
        """Whether run ``a`` comes after ``b``; the loser then knows what it shares with the winner."""
        if shared[a] != shared[b]:
            return shared[a] < shared[b]
        if shared[a] < 0:
            return a > b
        x, y = strings[a], strings[b]
        n = common_prefix(x, y, shared[a])
        after = a > b if n == len(x) == len(y) else n == len(y) or (n < len(x) and x[n] > y[n])
        shared[a if after else b] = n
        return after

    losers = [0] * size

    def play(node: int) -> int:
        if node >= size:
            return node - size
        a, b = play(2 * node), play(2 * node + 1)
        if loses(a, b):
            a, b = b, a
        losers[node] = b
        return a

    winner = play(1)
    while shared[winner] >= 0:
        yield shared[winner], winner, strings[winner]
        shared[winner], strings[winner] = next(sources[winner], end)
        node = (winner + size) // 2
        while node:
            if loses(winner, losers[node]):
                winner, losers[node] = losers[node], winner
            node //= 2
