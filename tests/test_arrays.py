"""Sums and inner products over Arrow lists."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from babelstream.functions.arrays import floats, margins, run_sums
from babelstream.operators.featurize import packed
from babelstream.sources.vectors import VectorModel


def test_run_sums_add_up_each_run():
    rng = np.random.default_rng(3)
    lengths = np.array([3, 0, 1, 7, 2])
    values = rng.normal(size=(13, 4)).astype(np.float32)
    want = [part.sum(axis=0, dtype=np.float64) for part in np.split(values, np.cumsum(lengths)[:-1])]
    assert run_sums(values, lengths) == pytest.approx(np.array(want), abs=1e-12)
    assert run_sums(values[:0], lengths[:0]).shape == (0, 4)


def test_margins_of_vectors_of_different_sizes():
    features = pa.array([[1.0, 2.0], None, [], [3.0], [1.0, 1.0, 1.0], []], pa.list_(pa.float64()))
    weights = pa.array([[0.5, -1.0], [1.0], [], [2.0], [1.0, 2.0, 3.0], []], pa.list_(pa.float64()))
    assert margins(features, weights).to_pylist() == [-1.5, None, 0.0, 6.0, 6.0, 0.0]
    assert margins(features.slice(3), weights.slice(3)).to_pylist() == [6.0, 6.0, 0.0]
    assert margins(features.slice(0, 0), weights.slice(0, 0)).to_pylist() == []
    with pytest.raises(ValueError, match="differ in size"):
        margins(features.slice(3, 2), weights.slice(2, 2))


def test_packed_vectors_hold_the_same_floats(spark):
    words = [("a", [1.5, -2.0]), ("b", [0.1, None]), ("c", [3.0, 4.0])]
    model = VectorModel("m", spark.createDataFrame(words, "word string, vector array<float>"), 2, 3, 100)
    rows = packed(model).vectors.orderBy("word").toArrow()
    column = rows["vector"].combine_chunks().cast(pa.binary())
    assert floats(column).tolist() == [1.5, -2.0, pytest.approx(0.1), 0.0, 3.0, 4.0]
    assert floats(column.slice(1, 1)).tolist() == [pytest.approx(0.1), 0.0]
