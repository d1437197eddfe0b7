"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import re

import pytest

from babelstream.operators import learn
from babelstream.plans import examples, messages, runs, sketches, tokens


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _data_exchanges(plan: str) -> list[str]:
    """Shuffles of the data itself (the model's own small de-duplication excluded)."""
    found = re.findall(r"Exchange (hashpartitioning\([^)]*\)|rangepartitioning\([^)]*\)|SinglePartition)", plan)
    return [e for e in found if "word#" not in e]


def test_featurisation_is_one_shuffle_and_a_broadcast_lookup(spark, sf001):
    plan = _plan(examples.stream_featurize(spark, sf001))
    assert "BroadcastHashJoin" in plan
    data = _data_exchanges(plan)
    assert len(data) == 1 and "kafka_offset" in data[0], data


def test_lookups_copy_vectors_as_bytes(spark, sf001):
    plan = _plan(examples.stream_featurize(spark, sf001))
    joined = plan[plan.index("BroadcastHashJoin") :]
    assert "BroadcastExchange" in joined and "pack(vector" in joined[joined.index("BroadcastExchange") :]


def test_examples_are_scored_in_batches(spark):
    df = spark.createDataFrame([([1.0, 2.0], [0.5, 1.0])], "features array<double>, weights array<double>")
    plan = _plan(learn.predict(df))
    assert "ArrowEvalPython" in plan and "lambdafunction" not in plan


def test_model_coverage_counts_without_copies_of_tokens(spark, sf001):
    plan = _plan(tokens.model_coverage(spark, sf001))
    assert "Expand" not in plan
    # besides records and words, only counts of tokens are shuffled
    assert not [e for e in _data_exchanges(plan) if "struct" in e or "model_id" in e]


def test_snapshot_reads_stored_windows(spark, sf001):
    plan = _plan(runs.confusion_snapshot(spark, sf001))
    assert "MapInArrow" not in plan and "topic_messages.parquet" not in plan


def test_quarantine_regroup_reuses_record_partitioning(spark, sf001):
    plan = _plan(messages.message_statuses(spark, sf001))
    data = _data_exchanges(plan)
    assert len(data) == 1 and "kafka_offset" in data[0], data


@pytest.mark.parametrize(
    "job",
    [
        examples.stream_featurize, examples.class_centroids, tokens.model_coverage, tokens.oov_top_tokens,
        tokens.token_frequency_by_label, tokens.vocabulary_growth, messages.key_skew, messages.late_messages,
        messages.topic_leakage, messages.retry_duplicates, sketches.approx_vocabulary_size,
    ],
)
def test_no_cartesian_or_nested_loop_joins(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    plan = _plan(messages.retry_duplicates(spark, sf001))
    scan = next(line for line in plan.splitlines() if "topic_messages.parquet" in line)
    assert "PushedFilters: [IsNotNull(payload)]" in scan
    assert "ts_type" not in scan.split("ReadSchema:")[1]
