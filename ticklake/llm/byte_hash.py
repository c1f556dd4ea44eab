"""64-bit hashes of any ranges of a byte buffer, for many ranges at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15
#: A fixed random odd number for each byte value.
_VALUES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """``x`` with every output bit depending on all input bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class RangeHashes:
    """Hashes of ranges of ``data`` (uint8): equal bytes give equal hashes, wherever they lie."""

    _powers = _inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        if len(RangeHashes._powers) < n:
            for name, base in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 1 << 64))):
                factors = np.full(n, base, np.uint64)
                factors[0] = 1
                setattr(RangeHashes, name, np.cumprod(factors))
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(_VALUES[data] * self._powers[: n - 1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self._inverses[start])

    def windows(self, width: int) -> np.ndarray:
        """The hash of every range of ``width`` bytes, by its start."""
        n = max(0, len(self.sums) - width)
        return mixed((self.sums[width:] - self.sums[:n]) * self._inverses[:n])


def slices(texts: Iterable[bytes], most: int = 1 << 18) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of ``texts`` of about ``most`` bytes in all, each with its first index; a longer text comes alone.

    Small runs keep the arrays of hashes, eight times their size, in the processor's
    cache, and only one run of encoded texts is held at a time.
    """
    first, part, size = 0, [], 0
    for text in texts:
        if part and size + len(text) > most:
            yield first, part
            first, part, size = first + len(part), [], 0
        part.append(text)
        size += len(text)
    if part:
        yield first, part
