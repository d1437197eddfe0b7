"""CRC-32 of many byte spans at once.

A CRC is linear: every byte adds its own value, which depends only on the byte
and its distance from the end of the span, and the length adds a constant. So
the checksums of all spans are one table lookup per byte and one XOR over each
span. Spans longer than the table are cut into blocks that are then folded,
each block moved on by the bytes after it.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 64

# What a byte adds at each distance from the end, and what the length of a span adds.
_LENGTH = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], np.uint32)
_PLACE = np.array([[zlib.crc32(bytes([b]) + bytes(d)) for b in range(256)] for d in range(BLOCK)], np.uint32) ^ _LENGTH[1:, None]

# What each bit of a checksum becomes BLOCK bytes later.
_NEXT = np.array([zlib.crc32((1 << i).to_bytes(4, "little") + bytes(BLOCK - 4)) for i in range(32)], np.uint32) ^ _LENGTH[BLOCK]


def _moved(values: np.ndarray, step: np.ndarray) -> np.ndarray:
    """``values`` moved on by the number of bytes that ``step`` stands for."""
    out = np.zeros_like(values)
    for i, bit in enumerate(step):
        out ^= np.where(values >> np.uint32(i) & np.uint32(1), bit, np.uint32(0))
    return out


def _folded(parts: np.ndarray, after: np.ndarray) -> np.ndarray:
    """One value per span from those of its blocks; ``after`` counts the blocks behind each."""
    step = _NEXT
    while len(after) and after.max():
        odd = np.flatnonzero(after & 1)
        # the block behind an odd one belongs to the same span
        parts[odd + 1] ^= _moved(parts[odd], step)
        even = after & 1 == 0
        parts, after = parts[even], after[even] >> 1
        step = _moved(step, step)
    return parts


def crc32s(buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of buffer[start:end] for every span; spans may overlap but not be empty."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    sizes = ends - starts
    blocks = -(-sizes // BLOCK)
    # blocks are counted from the end of their span, so only its first one may be short
    span = np.repeat(np.arange(len(sizes)), blocks)
    after = np.repeat(np.cumsum(blocks), blocks) - 1 - np.arange(len(span))
    stop = ends[span] - after * BLOCK
    width = stop - np.maximum(starts[span], stop - BLOCK)
    first = np.cumsum(width) - width
    distance = np.repeat(first + width, width) - 1 - np.arange(width.sum())
    added = _PLACE[distance, buffer[np.repeat(stop, width) - 1 - distance]]
    out = _folded(np.bitwise_xor.reduceat(added, first), after)
    constants = _LENGTH[np.minimum(sizes, BLOCK)]
    long = np.flatnonzero(sizes > BLOCK)
    lengths, which = np.unique(sizes[long], return_inverse=True)
    constants[long] = np.array([zlib.crc32(bytes(int(n))) for n in lengths], np.uint32)[which]
    return out ^ constants
