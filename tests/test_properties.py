"""Laws the jobs must keep, and the error bounds of the approximate views."""

import datetime as dt
import os

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerspark.jobs import analysis, ledger
from ledgerspark.operators.joins import lookup_join
from ledgerspark.operators.rank import ordinal_rank
from ledgerspark.plans import history, planning
from ledgerspark.plans.allocation import largest_remainder_allocation
from ledgerspark.plans.audit import cost_outlier_lines, revenue_validation
from tests.conftest import data_root
from tests.oracle import spark_rows


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW revenue AS SELECT * FROM read_parquet('{folder}/revenue.parquet')")
    return con.execute(sql).fetchall()


def test_pool_keeps_each_period_total(spark, folder):
    before = ledger.normalize_cost_matrix(spark, folder).groupBy("period").agg(F.sum("amount").alias("a"))
    after = ledger.pool_costs(spark, folder).groupBy("period").agg(F.sum("amount").alias("a"))
    assert sorted(map(tuple, before.collect()), key=str) == sorted(map(tuple, after.collect()), key=str)


def test_pooled_sources_add_up_to_pool_line(spark, folder):
    sources = analysis.pooled_cost_sources(spark, folder).groupBy("period").agg(F.sum("amount").alias("a"))
    pool = ledger.group_sum(spark, folder).withColumnRenamed("amount", "a")
    assert sorted(map(tuple, sources.collect()), key=str) == sorted(map(tuple, pool.collect()), key=str)


def test_signed_amounts_net_revenue_minus_cost(spark, folder):
    report = ledger.union_all(spark, folder)
    row = report.agg(F.sum("signed_amount").alias("net"),
                     F.sum(F.when(F.col("category") == "Ingresos", F.col("amount"))).alias("rev"),
                     F.sum(F.when(F.col("category") != "Ingresos", F.col("amount"))).alias("cost")).first()
    assert row.net == row.rev - row.cost


def test_results_do_not_depend_on_partitioning(spark, folder):
    first = spark_rows(ledger.cost_ledger(spark, folder).repartition(3))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = spark_rows(ledger.cost_ledger(spark, folder))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.sampled_from("abc")),
                          st.one_of(st.none(), st.integers(-3, 3))), max_size=40),
       st.integers(1, 6))
def test_rank_matches_a_sort(spark, rows, slices):
    df = spark.createDataFrame(rows, "x string, y long")
    ranked = ordinal_rank(df, ["x", "y"], "rank", num_slices=slices).collect()
    key = sorted(rows, key=lambda r: ((r[0] is not None, r[0] or ""), (r[1] is not None, r[1] or 0)))
    assert sorted(r.rank for r in ranked) == list(range(1, len(rows) + 1))
    by_rank = {r.rank: (r.x, r.y) for r in ranked}
    assert [by_rank[i + 1] for i in range(len(rows))] == [tuple(r) for r in key]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["g1", "g2", None]), st.integers(-5, 5)), min_size=1, max_size=40))
def test_grouped_rank_restarts_per_group(spark, rows):
    df = spark.createDataFrame(rows, "g string, v long")
    ranked = ordinal_rank(df, ["v"], "rank", partition_by=["g"], num_slices=4).collect()
    for g in {r[0] for r in rows}:
        values = sorted(r.v for r in ranked if r.g == g)
        ranks = [r.rank for r in sorted((r for r in ranked if r.g == g), key=lambda r: r.rank)]
        assert ranks == list(range(1, len(values) + 1))
        assert [r.v for r in sorted((r for r in ranked if r.g == g), key=lambda r: r.rank)] == values


def test_approx_distinct_within_five_percent(spark, folder):
    exact = dict(_duck(folder, "SELECT period_id, count(DISTINCT account) FROM revenue GROUP BY 1"))
    for r in analysis.approx_distinct_accounts(spark, folder).collect():
        want = exact[r.period_id]
        assert abs(r.distinct_accounts - want) <= 0.05 * want


def test_quantiles_within_one_percent_of_rank(spark, folder):
    ledger_rows = ledger.revenue_ledger(spark, folder).filter(F.col("amount").isNotNull())
    values = {}
    for r in ledger_rows.select("functional_unit", "amount").collect():
        values.setdefault(r.functional_unit, []).append(r.amount)
    for r in analysis.revenue_amount_quantiles(spark, folder).collect():
        xs = sorted(values[r.functional_unit])
        n = len(xs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in xs
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_accounts_meet_their_bounds(spark, folder):
    exact = _duck(folder, """SELECT period_id, account, count(*) * 1.0 / sum(count(*)) OVER (PARTITION BY period_id)
                             FROM revenue WHERE account IS NOT NULL GROUP BY 1, 2""")
    got = {(r.period_id, r.account): r.share for r in analysis.heavy_revenue_accounts(spark, folder).collect()}
    for period_id, account, share in exact:
        if share >= 0.01:
            assert abs(got[(period_id, account)] - float(share)) <= 0.1 * float(share)
        elif share < 0.009:
            assert (period_id, account) not in got


def test_overhead_allocation_keeps_monthly_cost(spark):
    # Made-up months: support centres that cost far more than care, a month
    # without a named period, and one without any care centre.
    lines = spark.createDataFrame([("2025-01", "A", 600), ("2025-01", "B", 400), ("2025-01", "S1", 1_000_000),
                                   ("2025-01", "S2", 1_000_000), (None, "A", 10), (None, "S1", 5),
                                   ("2025-02", "S1", 70), ("2025-02", "B", -5)],
                                  "period string, cost_center string, amount long")
    centers = spark.createDataFrame([("A", "QUIRURGICO"), ("B", "URGENCIAS"), ("S1", "APOYO"), ("S2", "APOYO")],
                                    "cost_center string, functional_unit string")
    out = planning.overhead_allocation(lines, centers)
    assert {(r.period, r.cost_center): (r.direct, r.overhead, r.total) for r in out.collect()} == {
        ("2025-01", "A"): (600, 1_200_000, 1_200_600), ("2025-01", "B"): (400, 800_000, 800_400),
        (None, "A"): (10, 5, 15), ("2025-02", "B"): (-5, 0, -5), ("2025-02", None): (0, 70, 70)}


def test_outliers_with_many_equal_amounts(spark):
    # Made-up lines: median 10 and MAD 1 in A; no spread in B; too few lines in C.
    amounts = {"A": [10] * 5 + [9] * 4 + [11] * 4 + [16, 15, 4, 4], "B": [7] * 9 + [900], "C": [1, 2, 3, 4, 500]}
    rows = [("2025-01", i, c, "x", a) for c, values in amounts.items() for i, a in enumerate(values)]
    lines = spark.createDataFrame(rows, "period string, position long, cost_center string, concept string, amount long")
    got = sorted((r.cost_center, r.amount, r.median, r.mad, r.n) for r in cost_outlier_lines(lines).collect())
    assert got == [("A", 4, 10, 1, 17), ("A", 4, 10, 1, 17), ("A", 16, 10, 1, 17)]


def test_shares_of_very_large_amounts_add_up(spark):
    amounts = [2**56 + 12_345, -(2**57) - 7, 1, 0, 99]
    rows = spark.createDataFrame([(i, 202501, a) for i, a in enumerate(amounts)], "line_id long, period_id long, amount long")
    sums = {r.line_id: r.total for r in largest_remainder_allocation(rows).groupBy("line_id").agg(F.sum("share").alias("total")).collect()}
    assert sums == dict(enumerate(amounts))


def test_accounts_with_a_line_break_are_malformed(spark):
    rows = spark.createDataFrame([(1, "4110102102\n", 202501, 5), (2, "4110102102", 202501, 5)],
                                 "line_id long, account string, period_id long, amount long").withColumn("loaded_at", F.lit(None).cast("timestamp"))
    calendar = spark.createDataFrame([(202501,)], "period_id long")
    assert [(r.line_id, r.reason) for r in revenue_validation(rows, calendar).collect()] == [(1, "malformed_account")]


def test_stored_loads_survive_a_stopped_merge(spark, tmp_path):
    # Made-up loads: line 1 is corrected twice, the middle version arrives last.
    def batch(*rows):
        return spark.createDataFrame([(i, 202501, "a", 1, amount, dt.datetime(2025, 1, day)) for i, day, amount in rows],
                                     "line_id long, period_id long, account string, carried long, amount long, loaded_at timestamp")

    loads = history.StoredLoads(spark, str(tmp_path))
    loads.merge(batch((1, 1, 10), (2, 1, 20), (2, 1, 20)))
    loads.store.write("0", "loads", batch((1, 9, 30)))  # stopped before the end
    assert sorted((r.line_id, r.amount) for r in loads.current().collect()) == [(1, 10), (2, 20)]
    for rows in ([(1, 9, 30)], [(1, 9, 30)], [(1, 5, 25)]):
        loads.merge(batch(*rows))
    assert sorted((r.line_id, r.amount) for r in loads.current().collect()) == [(1, 30), (2, 20)]
    assert sorted((r.line_id, r.version, r.amount, r.valid_to and r.valid_to.day, r.is_current) for r in loads.history().collect()) == [
        (1, 1, 10, 5, False), (1, 2, 25, 9, False), (1, 3, 30, None, True), (2, 1, 20, None, True)]


def test_a_lookup_is_shuffled_once_it_has_grown(spark, tmp_path, monkeypatch):
    spark.range(10).withColumn("name", F.lit("x")).write.parquet(str(tmp_path / "t"))
    spark.range(5).write.parquet(str(tmp_path / "facts"))

    def plan():
        lookup = spark.read.schema("id long, name string").parquet(str(tmp_path / "t"))
        facts = spark.read.schema("id long").parquet(str(tmp_path / "facts"))
        return lookup_join(facts, lookup, "id", ["name"])._jdf.queryExecution().sparkPlan().toString()

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        assert "BroadcastHashJoin" in plan()
        spark.range(200_000).withColumn("name", F.lit("y")).write.mode("append").parquet(str(tmp_path / "t"))
        assert "BroadcastHashJoin" not in plan()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_forecast_follows_a_linear_trend(spark):
    # Made-up ledger: revenue grows by 10 every month, so the forecast continues the line.
    rows = [(dt.date(2024, m, 1), "UNIT", 1000 + 10 * (m - 1)) for m in range(1, 13)]
    ledger_rows = spark.createDataFrame(rows, "period_date date, functional_unit string, amount long")
    out = planning.monthly_revenue_forecast(ledger_rows, horizon=3).orderBy("period_date").collect()
    assert [r.period_date for r in out] == [dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1)]
    assert [r.forecast for r in out] == [1120, 1130, 1140]
