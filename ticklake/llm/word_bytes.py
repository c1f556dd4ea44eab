"""Cutting UTF-8 text into words with one table look-up per byte."""

from __future__ import annotations


def word_table(digits: bool) -> bytes:
    """A table for ``bytes.translate``: A-Z in lower case, separators blank, letters and bytes beyond ASCII kept.

    ``digits`` says whether 0-9 belong to words.
    """
    kept = set(range(128, 256)) | set(b"abcdefghijklmnopqrstuvwxyz") | (set(b"0123456789") if digits else set())
    lower = bytes(range(256)).lower()
    return bytes(c if c in kept else 32 for c in lower)
