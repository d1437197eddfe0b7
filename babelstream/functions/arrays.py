"""Numpy helpers over Arrow lists, for code that runs in tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sums, in doubles, of consecutive runs of ``values`` with the given ``lengths``.

    Every run is added up from its first value to its last, one value of all
    runs at a time, so a sum does not depend on what lies beside the run.
    """
    order = np.argsort(-lengths, kind="stable")
    most, starts = lengths[order], (np.cumsum(lengths) - lengths)[order]
    sums = np.zeros((len(lengths), *values.shape[1:]))
    for i in range(most[0] if len(most) else 0):
        longer = np.searchsorted(-most, -i)  # runs of more than i values come first
        sums[:longer] += values[starts[:longer] + i]
    out = np.empty_like(sums)
    out[order] = sums
    return out


def floats(column: pa.BinaryArray) -> np.ndarray:
    """All floats of a column whose values are the bytes of floats, one value after the other."""
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.float32, (ends[-1] - ends[0]) // 4, ends[0])


def margins(features: pa.Array, weights: pa.Array) -> pa.Array:
    """The inner products of two columns of vectors, whose sizes may differ from row to row; null where either is."""
    known = np.ones(len(features), bool)
    if features.null_count or weights.null_count:
        both = pc.and_(features.is_valid(), weights.is_valid())
        known, features, weights = both.to_numpy(zero_copy_only=False), features.filter(both), weights.filter(both)
    sizes = features.value_lengths().to_numpy(zero_copy_only=False)
    if not np.array_equal(sizes, weights.value_lengths().to_numpy(zero_copy_only=False)):
        raise ValueError("features and weights differ in size")
    products = features.flatten().to_numpy(zero_copy_only=False) * weights.flatten().to_numpy(zero_copy_only=False)
    found = np.zeros(len(known))
    # the zero at the end is where an empty vector may start
    found[known] = np.where(sizes > 0, np.add.reduceat(np.append(products, 0.0), np.cumsum(sizes) - sizes), 0.0) if len(sizes) else []
    return pa.array(found, mask=~known)
