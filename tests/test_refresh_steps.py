"""Tests for the steps that dominate the runtime of subsequent nightly runs."""

from cartway.operators.joins import split_by_bloom_filter


def test_bloom_filter_split_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(10_000).selectExpr("nullif(id, 0) AS key")
    lookup_df = spark.range(100).selectExpr("int(nullif(id, 0)) AS key")
    candidate_keys, unmatched_keys = (
        {row.key for row in split_df.collect()}
        for split_df in split_by_bloom_filter(df, lookup_df, ["key"])
    )
    assert {None, *range(1, 100)} <= candidate_keys and len(candidate_keys) < 110
    assert unmatched_keys == {None, *range(1, 10_000)} - candidate_keys
