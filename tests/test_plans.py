"""The physical plans stay distributed: pushed-down scans, broadcast lookups,
no Python in the hot path, no single-task stages."""

import contextlib
import io
import os

import pytest

from ledgerspark.jobs import ledger
from tests.conftest import data_root


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def test_report_plan(spark, folder):
    plan = _plan(ledger.union_all(spark, folder))
    for banned in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "SortMergeJoin", "SinglePartition"):
        assert banned not in plan
    assert "PushedFilters: [IsNotNull(cost_center), Not(In(cost_center" in plan
    tree = plan.split("\n\n")[0]
    assert tree.count("BroadcastHashJoin") == 5
    assert tree.count("BroadcastNestedLoopJoin") == 1
    assert tree.count("Exchange") - tree.count("BroadcastExchange") == 1


def test_weights_are_broadcast_however_large_revenue_is(spark, folder):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "16k")  # less than the revenue of this folder
    try:
        plan = _plan(ledger.revenue_ledger(spark, folder))
    finally:
        spark.conf.set(limit, before)
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin Cross BuildRight" in plan


def test_planning_the_cost_ledger_only_reads_schemas(spark, folder):
    sc = spark.sparkContext
    sc.setJobGroup("planning", "cost ledger")
    try:
        _plan(ledger.cost_ledger(spark, folder))
        jobs = sc.statusTracker().getJobIdsForGroup("planning")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) <= 4  # one footer of each of its four tables


def test_pool_branch_reads_only_pooled_columns(spark, folder):
    plan = _plan(ledger.cost_ledger(spark, folder))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert any("agua" not in s and "medicamentos" in s for s in schemas)


def test_exception_list_aggregates_before_shuffle(spark, folder):
    plan = _plan(ledger.unclassified_accounts(spark, folder))
    assert "partial_" in plan or plan.count("HashAggregate") >= 2
    assert "SortMergeJoin" not in plan


def test_cost_per_service_reads_only_needed_revenue_columns(spark, folder):
    from ledgerspark.jobs import analysis

    plan = _plan(analysis.unit_cost_per_service(spark, folder))
    revenue_scans = [s for s in plan.splitlines() if s.startswith("ReadSchema") and "line_id" in s]
    assert revenue_scans and all("amount" not in s for s in revenue_scans)
    for banned in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "SinglePartition"):
        assert banned not in plan


def test_weight_drift_builds_its_grid_without_a_join(spark, folder):
    from ledgerspark.jobs import analysis

    plan = _plan(analysis.capitation_weight_drift(spark, folder))
    assert "Generate" in plan
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "SinglePartition"):
        assert banned not in plan
    revenue_scans = [s for s in plan.splitlines() if s.startswith("ReadSchema") and "line_id" in s]
    assert revenue_scans and all("carried" not in s for s in revenue_scans)
