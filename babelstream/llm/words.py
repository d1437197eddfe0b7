"""Words of many texts at once, as NumPy arrays over one UTF-8 buffer.

A word is a maximal run of characters other than space and the control
characters tab to carriage return (U+0009 to U+000D). Operators that need word
positions or word hashes for whole partitions work on these arrays instead of
on Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Texts are processed in slices of about this many characters, so that memory
# follows the slice (or one very long text), not the partition.
SLICE_CHARS = 2_000_000
_STEP = 1 << 20

_RNG = np.random.default_rng(0x5EED)
_BYTE = _RNG.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_WORD_BASES = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. n - 1 modulo 2 ** 64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit over all bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def spans_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _BASE) -> np.ndarray:
    """A 64-bit hash of values[start:end] for every span, from one prefix sum."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    low = int(starts.min())
    part = values[low : int(ends.max())]
    sums = np.zeros(len(part) + 1, np.uint64)
    np.cumsum(part * _powers(base, len(part)), out=sums[1:])
    back = _powers(pow(base, -1, 2**64), len(part) + 1)
    return mix((sums[ends - low] - sums[starts - low]) * back[starts - low] + (ends - starts).astype(np.uint64))


class Words:
    """The words of a list of texts.

    ``buffer`` holds the UTF-8 bytes, ``starts`` and ``ends`` the byte range of
    each word, and text ``i`` has the words ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, texts: Sequence[str | None], lower_ascii: bool = False):
        raw = [b"" if t is None else t.encode("utf-8", "surrogatepass") for t in texts]
        if lower_ascii:
            raw = [r.lower() for r in raw]
        self.raw = b"\n".join(raw) + b"\n"
        self.buffer = np.frombuffer(self.raw, np.uint8)
        blank = np.ones(len(self.buffer) + 1, np.int8)
        blank[1:] = (self.buffer == 32) | ((self.buffer >= 9) & (self.buffer <= 13))
        edges = np.diff(blank)
        self.starts = np.flatnonzero(edges == -1)
        self.ends = np.flatnonzero(edges == 1)
        self.offsets = np.zeros(len(raw) + 1, np.int64)
        np.cumsum([len(r) + 1 for r in raw], out=self.offsets[1:])
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    def text_of_word(self) -> np.ndarray:
        """For every word the index of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def place(self) -> np.ndarray:
        """For every word its position within its text."""
        return np.arange(len(self)) - np.repeat(self.first[:-1], self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        out = np.empty(len(self), np.uint64)
        i = 0
        while i < len(out):
            j = max(i + 1, int(np.searchsorted(self.ends, self.starts[i] + _STEP, "right")))
            low, high = int(self.starts[i]), int(self.ends[j - 1])
            out[i:j] = spans_hash(_BYTE[self.buffer[low:high]], self.starts[i:j] - low, self.ends[i:j] - low)
            i = j
        return out


def window_hashes(hashes: np.ndarray, starts: np.ndarray, size: int, which: int = 0) -> np.ndarray:
    """A hash of ``size`` consecutive word hashes from each start; ``which`` picks one of two independent hashes."""
    return spans_hash(mix(hashes + np.uint64(which)), starts, starts + size, _WORD_BASES[which])


def slices(texts: Sequence[str | None], limit: int = SLICE_CHARS) -> Iterator[slice]:
    """Consecutive slices of the texts with about ``limit`` characters each."""
    start, held = 0, 0
    for i, t in enumerate(texts):
        held += len(t or "") + 1
        if held >= limit:
            yield slice(start, i + 1)
            start, held = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
