"""Tests that Bloom filtering has no false negatives and does not shuffle the input rows."""

import pytest
from pyspark.sql.functions import col, count, count_if

from auditframe.llm import bloom
from auditframe.llm.bloom import bloom_filter_rows, split_by_bloom_filter
from tests.support import create_df, sort_rows, rows_of, measure_shuffle_bytes


@pytest.mark.parametrize("keys_per_block, passing_share", [(10, 0.002), (30, 0.03)])
def test_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, keys_per_block, passing_share
):
    monkeypatch.setattr(bloom, "_BLOCK_BITS", 10)
    n_members = keys_per_block << 10
    n_non_members = 200_000
    filtered_df = bloom_filter_rows(
        spark.range(n_members + n_non_members), spark.range(n_members), ["id"]
    )
    true_positives, total = filtered_df.agg(
        count_if(col("id") < n_members), count("*")
    ).first()
    assert (
        true_positives == n_members
        and 0 < total - n_members < passing_share * n_non_members
    )


def test_null_keys_match_and_empty_filter_matches_nothing(spark):
    df = create_df(
        spark,
        "a bigint, b int, _block_0 int",
        [(None, 1, 0), (2, None, 0), (2, 3, 0)] * 2,
    )
    assert (
        rows_of(bloom_filter_rows(df, df.filter("b = 1"), ["a", "b"]))
        == [(None, 1, 0)] * 2
    )
    assert rows_of(bloom_filter_rows(df, df.limit(0), ["a", "b"])) == []


def test_saturated_filter_splits_rows_without_loss_or_overlap(spark, monkeypatch):
    monkeypatch.setattr(bloom, "_BLOCK_BITS", 1)
    df = create_df(spark, "id bigint", [(n,) for n in [None, *range(500)]] * 2)
    matched, unmatched = map(
        rows_of, split_by_bloom_filter(df, spark.range(150), ["id"])
    )
    assert sort_rows(matched + unmatched) == rows_of(df)
    assert (
        len(matched) > 300
        and unmatched
        and not any(n in range(150) for (n,) in unmatched)
    )


def test_input_rows_are_not_shuffled(spark):
    assert (
        measure_shuffle_bytes(
            bloom_filter_rows(spark.range(10**6), spark.range(10), ["id"])
        )
        < 1000
    )
