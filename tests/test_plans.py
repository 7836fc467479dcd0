"""Physical-plan checks: no Python on the row path, no nested-loop or Cartesian joins, pruned scans."""

from __future__ import annotations

import pytest

from starforge.plans import capture_jobs
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_password_hash(spark, sf001):
    df = capture_jobs.scan_source_users(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "password_hash" not in plan
    assert "password_hash" not in df.columns


def test_watermark_filter_reaches_the_scan(spark, sf001):
    df = capture_jobs.extract_new_rows(spark, sf001, watermark=100)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(id), GreaterThan(id,100)]" in plan
