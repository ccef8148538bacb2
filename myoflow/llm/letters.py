"""Texts as arrays of letters, so that words are hashed and scored without a loop over them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Characters looked at together. Longer texts are cut at blanks.
PIECE = 1 << 18
_FACTOR = 0x9E3779B97F4A7C15
_POWERS, _INVERSES = (np.multiply.accumulate(np.array([1] + [f] * (PIECE + 1), np.uint64))
                      for f in (_FACTOR, pow(_FACTOR, -1, 1 << 64)))


def pieces(text: str | None) -> Iterator[tuple[int, np.ndarray]]:
    """(where it starts, its characters) for each piece of ``text`` in lower case,
    with a blank before and after. ASCII characters that are no letters are blanks."""
    lower, at = (text or "").lower(), 0
    while at < len(lower):
        end = len(lower) if len(lower) - at <= PIECE - 2 else lower.rfind(" ", at + 1, at + PIECE - 2)
        end = end if end > 0 else at + PIECE - 2
        codes = np.frombuffer(f" {lower[at:end]} ".encode("utf-32-le", "replace"), "<u4").copy()
        codes[(codes < 97) | ((codes > 122) & (codes < 128))] = 32
        yield at, codes
        at = end


def word_edges(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end in a piece."""
    blank = codes == 32
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    return edges[::2], edges[1::2]


def hash_spans(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, bits: int) -> np.ndarray:
    """A hash of ``bits`` bits for the letters of each span, wherever the span stands."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(codes * _POWERS[:len(codes)], dtype=np.uint64)])
    hashes = (sums[ends] - sums[starts]) * _INVERSES[starts]
    hashes ^= hashes >> np.uint64(31)
    return (hashes * np.uint64(_FACTOR) >> np.uint64(64 - bits)).astype(np.int64)
