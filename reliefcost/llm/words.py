"""Words and their hashes for whole batches of texts (used inside Spark tasks).

Hashes are sums of byte values times powers of an odd number, taken from running
sums over all texts of a batch at once, so no word is ever a Python object.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd

#: Texts are worked on in slices of about this many characters, which bounds a task's memory.
SLICE_CHARS = 1_000_000
#: A-Z to a-z, all other bytes as they are.
LOWER = bytes(range(256)).lower()
_BASE = 0x9E3779B97F4A7C15


def slices(frame: pd.DataFrame, text: str = "text") -> Iterator[pd.DataFrame]:
    """``frame`` in runs of rows whose texts together hold about ``SLICE_CHARS`` characters."""
    if frame.empty:
        return
    ends = np.cumsum([len(t) if t else 0 for t in frame[text]]) // SLICE_CHARS
    cuts = np.flatnonzero(np.diff(ends)) + 1
    for start, stop in zip([0, *cuts], [*cuts, len(frame)], strict=True):
        yield frame.iloc[start:stop]


def mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A 64-bit finaliser: spreads ``x`` over all bits, differently for each salt."""
    x = (x ^ np.uint64(salt * _BASE % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(29)
    return x


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of ``_BASE`` from 0 to 2**bits - 1, and their inverses, modulo 2**64."""
    up, down = (np.full(2**bits, b, dtype=np.uint64) for b in (_BASE, pow(_BASE, -1, 2**64)))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


@cache
def _byte_values() -> np.ndarray:
    return mixed(np.arange(1, 257, dtype=np.uint64))


class Words:
    """The words of some texts between ASCII white space, A-Z lower-cased; a null text has none.

    ``hashes`` has every word's 64-bit hash, one text after another; the words of
    text i are ``starts[i]`` to ``starts[i + 1]``.  Bytes in ``without`` are deleted first.
    """

    def __init__(self, texts: Iterable[str | None], without: bytes = b"", lower: bytes = LOWER):
        parts = [t.encode().translate(lower, without) if t else b"" for t in texts]
        text_ends = np.cumsum([len(p) + 1 for p in parts], dtype=np.int64)
        self.bytes = np.frombuffer(b" ".join([*parts, b""]), dtype=np.uint8)
        inside = (self.bytes != 32) & ((self.bytes < 9) | (self.bytes > 13))
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        self.first, self.end = edges[::2], edges[1::2]
        self.starts = np.concatenate([[0], np.searchsorted(self.first, text_ends)])
        self.hashes = self.hash_of(self.first, self.end)

    def hash_of(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from ``first`` up to ``end``, pair by pair."""
        if not len(first):
            return np.zeros(0, dtype=np.uint64)
        if not hasattr(self, "_sums"):
            self._powers = _powers(max(21, int(len(self.bytes)).bit_length()))
            self._sums = np.zeros(len(self.bytes) + 1, dtype=np.uint64)
            np.cumsum(_byte_values()[self.bytes] * self._powers[0][: len(self.bytes)], out=self._sums[1:])
        return mixed((self._sums[end] - self._sums[first]) * self._powers[1][first])

    @property
    def owner(self) -> np.ndarray:
        """Each word's text, by number."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order."""
    values = np.sort(values)
    return values[np.diff(values, prepend=~values[:1]) != 0] if len(values) else values
