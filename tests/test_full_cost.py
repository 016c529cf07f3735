"""Full cost of centres, against passing cost on again and again in plain Python."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerspark.jobs import analysis, ledger
from ledgerspark.plans.full_cost import full_cost_result
from ledgerspark.sources.tables import Tables
from tests.conftest import data_root

LEDGER = "period string, cost_center string, amount long"
USAGE = "usage_id long, period string, provider string, receiver string, quantity long"


def _expected(costs, revenues, usage):
    """(period, centre) -> (revenue, own cost, support cost), by repeated rounds."""
    own, earned, sums = defaultdict(int), defaultdict(int), defaultdict(int)
    for period, center, amount in costs:
        own[period, center] += amount or 0
    for period, center, amount in revenues:
        earned[period, center] += amount or 0
    for period, provider, receiver, quantity in usage:
        if None not in (period, provider, receiver) and provider != receiver:
            sums[period, provider, receiver] += quantity or 0
    use = defaultdict(dict)
    for (period, provider, receiver), quantity in sums.items():
        if quantity > 0:
            use[period, provider][period, receiver] = quantity
    passing, before = set(), None
    while passing != before:
        before = set(passing)
        passing |= {p for p, to in use.items() if any(r not in use or r in passing for r in to)}
    centers = set(own) | set(earned) | set(use) | {r for to in use.values() for r in to}
    holds = {c: float(own[c]) for c in centers}
    for _ in range(100_000):
        moving = {p: holds[p] for p in passing if holds[p]}
        if sum(map(abs, moving.values())) < 1e-7:
            break
        for p in moving:
            holds[p] = 0.0
        for p, amount in moving.items():
            total = sum(use[p].values())
            for receiver, quantity in use[p].items():
                holds[receiver] += amount * quantity / total
    return {c: (earned[c], own[c], holds[c] - own[c]) for c in centers}


def _check(result, expected):
    got = {(r.period, r.cost_center): r for r in result.collect()}
    assert got.keys() == expected.keys()
    for key, (revenue, own, support) in expected.items():
        row = got[key]
        assert (row.revenue, row.own_cost) == (revenue, own)
        assert row.support_cost == pytest.approx(support, abs=0.011)
        assert row.result == pytest.approx(revenue - own - support, abs=0.011)


def test_support_centres_that_serve_each_other(spark):
    # Made-up months. January: kitchen and laundry serve each other and two wards, and the
    # porters through the store only; two archives serve nobody else; returns exceed one use.
    costs = [("2025-01", "KITCHEN", 900), ("2025-01", "LAUNDRY", 300), ("2025-01", "WARD A", 50),
             ("2025-01", "STORE", -70), ("2025-01", "ARCHIVE 1", 40), ("2025-01", "ARCHIVE 2", None),
             ("2025-02", "KITCHEN", 10), (None, "WARD A", 5), ("2025-01", None, 6)]
    revenues = [("2025-01", "WARD A", 2_000), ("2025-03", "WARD B", 7), ("2025-01", None, None), ("", "WARD B", 3)]
    usage = [("2025-01", "KITCHEN", "LAUNDRY", 30), ("2025-01", "LAUNDRY", "KITCHEN", 5),
             ("2025-01", "KITCHEN", "WARD A", 60), ("2025-01", "KITCHEN", "WARD A", -20),
             ("2025-01", "LAUNDRY", "WARD B", 1), ("2025-01", "STORE", "PORTERS", 9), ("2025-01", "PORTERS", "LAUNDRY", 2),
             ("2025-01", "ARCHIVE 1", "ARCHIVE 2", 4), ("2025-01", "ARCHIVE 2", "ARCHIVE 1", 4),
             ("2025-01", "KITCHEN", "ARCHIVE 1", 10), ("2025-01", "KITCHEN", "KITCHEN", 99),
             ("2025-01", "WARD A", "WARD B", 3), ("2025-01", "WARD A", "WARD B", -3),
             ("2025-02", "KITCHEN", None, 8), (None, "KITCHEN", "WARD A", 8), ("2025-04", "STORE", "WARD B", 1),
             ("2025-01", "KITCHEN", "WARD B", None)]
    result = full_cost_result(spark.createDataFrame(costs, LEDGER), spark.createDataFrame(revenues, LEDGER),
                              spark.createDataFrame([(i, *u) for i, u in enumerate(usage)], USAGE))
    _check(result, _expected(costs, revenues, usage))


def test_a_nearly_closed_circle_passes_everything_on(spark):
    # Made-up use: all but a billionth of what two centres do is for each other.
    usage = [(1, "m", "A", "B", 10**9), (2, "m", "B", "A", 10**9), (3, "m", "A", "WARD", 1)]
    costs = spark.createDataFrame([("m", "A", 10**9), ("m", "B", 500)], LEDGER)
    result = full_cost_result(costs, spark.createDataFrame([], LEDGER), spark.createDataFrame(usage, USAGE))
    assert {r.cost_center: r.support_cost for r in result.collect()} == {"A": -1e9, "B": -500.0, "WARD": 1_000_000_500.0}


def test_without_rows_and_without_use(spark):
    none, unused = spark.createDataFrame([], LEDGER), spark.createDataFrame([], USAGE)
    assert full_cost_result(none, none, unused).count() == 0
    costs = spark.createDataFrame([("m", "A", 5)], LEDGER)
    assert [tuple(r) for r in full_cost_result(costs, none, unused).collect()] == [("m", "A", 0, 5, 0.0, -5.0)]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_job_equals_repeated_allocation(spark, folder):
    path = os.path.join(data_root(), folder)
    rows = [[tuple(r) for r in lines.groupBy("period", "cost_center").agg(F.sum("amount")).collect()]
            for lines in (ledger.cost_ledger(spark, path), ledger.revenue_ledger(spark, path))]
    usage = [tuple(r)[1:] for r in Tables(spark, path).support_usage.collect()]
    _check(analysis.full_cost_result(spark, path), _expected(*rows, usage))
