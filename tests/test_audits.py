"""Tests for detecting duplicate invoice lines without shuffling their label columns."""

import re
from unittest.mock import patch

import pytest

from cartway.reports.audits import audit_keys
from tests.made_up import make_df, make_invoice_lines


def run_key_audit(spark, lines):
    return audit_keys(
        make_df(spark, "invoice_lines", lines),
        make_df(spark, "outlets", []),
        make_df(spark, "visit_plan", []),
    )


def test_shuffle_excludes_label_columns(spark, capsys):
    run_key_audit(spark, make_invoice_lines({"A": {1: 1}})).explain()
    shuffles = re.findall(
        r"Exchange hashpartitioning.*unit_price.*", capsys.readouterr().out
    )
    assert shuffles and not any("product_name" in shuffle for shuffle in shuffles)


@pytest.mark.parametrize("most_labels", [1, 100])
def test_lines_with_different_labels_are_not_duplicates(spark, most_labels):
    (line,) = make_invoice_lines({"A": {1: 1}})
    overrides = [
        {},
        {"product_name": None},
        {"product_name": ""},
        {"category": "tea"},
        {"product_code": None},
    ]
    with patch("cartway.reports.audits.BROADCAST_ROWS", most_labels):
        counts = dict(
            run_key_audit(
                spark, [line | override for override in overrides * 2]
            ).collect()
        )
    assert counts["line_repeated"] == len(overrides)
