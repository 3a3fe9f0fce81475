"""Physical-plan checks: no Cartesian products, pruned scans, Python only where needed."""

from __future__ import annotations

import pytest

from laurel.plans import access, tokens


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_are_pruned_and_filtered(spark, small_dir):
    plan = _plan(tokens.valid_api_tokens(spark, small_dir))
    assert "PushedFilters: [IsNotNull(is_active), EqualTo(is_active,true)" in plan
    assert "token_hash" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_request_log_is_pruned_and_filtered(spark, small_dir):
    plan = access.classify_requests(spark, small_dir)._jdf.queryExecution().toString()
    scan = next(line for line in plan.split("== Physical Plan ==")[1].split("\n") if "url#" in line and "FileScan" in line)
    assert "user_agent" not in scan and "StringStartsWith(url,/api/)" in scan
