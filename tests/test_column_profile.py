"""Tests for exact distinct counts of integer columns without grouping by individual value."""

import re

from cartway.reports.profiles import column_profile


def test_counts_distinct_integers_without_grouping_by_value(spark):
    values = [*range(-130, 130), 0, 63, 64, -64, 2**63 - 1, -(2**63), None, None]
    profile = column_profile(
        {
            "ids": spark.createDataFrame(
                [(value, None) for value in values], "id long, unset int"
            )
        }
    )
    assert not re.search(
        r"keys=\[column_name#\d+, value#",
        profile._jdf.queryExecution().executedPlan().toString(),
    )
    actual = profile.select(
        "column_name", "row_count", "null_count", "distinct_count"
    ).collect()
    assert sorted(actual) == [("id", 268, 2, 262), ("unset", 268, 268, 0)]
