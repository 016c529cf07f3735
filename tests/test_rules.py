"""The report rules on a small worked example and on edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerspark.plans.audit import lookup_duplicate_audit
from ledgerspark.operators.columns import drop_columns, rename_columns
from ledgerspark.operators.joins import lookup_join
from ledgerspark.operators.rank import ordinal_rank
from ledgerspark.operators.setops import union_all
from ledgerspark.plans import cost, report, revenue
from ledgerspark.plans.allocation import allocation_loss, largest_remainder_allocation
from tests import builders


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def _rows(df):
    return sorted([tuple(r) for r in df.collect()], key=_key)


def _report(t):
    costs = cost.cost_ledger(t["cost_matrix"], t["calendar"], t["centers"], t["concepts"])
    revs = revenue.revenue_ledger(t["revenue"], t["accounts"], t["calendar"])
    return report.financial_report(costs, revs)


def test_golden_report(spark):
    t = builders.golden_tables(spark)
    assert _rows(_report(t)) == sorted(builders.GOLDEN_REPORT, key=_key)


def test_golden_exceptions(spark):
    t = builders.golden_tables(spark)
    got = revenue.unclassified_accounts(revenue.allocate_by_weights(t["revenue"]), t["accounts"])
    assert _rows(got) == sorted(builders.GOLDEN_EXCEPTIONS, key=_key)


def test_golden_revenue_reconciles(spark):
    t = builders.golden_tables(spark)
    reported = revenue.revenue_ledger(t["revenue"], t["accounts"], t["calendar"]).agg(F.sum("amount")).first()[0]
    lines = revenue.attach_accounts(revenue.allocate_by_weights(t["revenue"]), t["accounts"])
    unclassified = revenue.unclassified_lines(lines).agg(F.sum("amount")).first()[0]
    assert (reported, unclassified) == (1322, 250)
    assert 1657 == reported + unclassified + 77 + 8


def test_duplicate_chart_account_repeats_lines(spark):
    t = builders.golden_tables(spark)
    t["accounts"] = t["accounts"].unionByName(t["accounts"].filter(F.col("account") == "4110102102"))
    revs = revenue.revenue_ledger(t["revenue"], t["accounts"], t["calendar"])
    assert revs.filter(F.col("concept") == "CONSULTA").count() == 6


def test_padded_pool_label_drops_pharmacy_lines(spark):
    t = builders.golden_tables(spark)
    t["concepts"] = t["concepts"].withColumn(
        "concept", F.when(F.col("concept") == "medicamentos", F.lit("medicamentos ")).otherwise(F.col("concept")))
    costs = cost.cost_ledger(t["cost_matrix"], t["calendar"], t["centers"], t["concepts"])
    assert costs.filter(F.col("cost_center") == "SERVICIO FARMACÉUTICO").count() == 0


@pytest.mark.parametrize("amount,total", [(1, 0), (100, 92), (-1000, -992), (1_000_000, 999_994)])
def test_capitation_shares_sum(spark, amount, total):
    rev = builders.revenue_rows(spark, [(1, "4110102702", 1000, amount)])
    shares = revenue.allocate_by_weights(rev)
    assert shares.count() == 14
    assert shares.agg(F.sum("amount")).first()[0] == total
    assert {r.carried for r in shares.collect()} == {1000}


def test_null_capitation_amount_gives_null_shares(spark):
    rev = builders.revenue_rows(spark, [(1, "4110102702", 5, None)])
    shares = revenue.allocate_by_weights(rev).collect()
    assert len(shares) == 14 and all(r.amount is None for r in shares)


def test_no_capitation_rows_pass_through(spark):
    rev = builders.revenue_rows(spark, [(1, "4110102102", 1, 10), (2, None, 1, 5), (2, " 4110102702", 1, 7)])
    got = _rows(revenue.allocate_by_weights(rev))
    assert got == sorted([(1, "4110102102", 1, 10), (2, " 4110102702", 1, 7)], key=_key)


def test_largest_remainder_adds_up(spark):
    amounts = [1, 100, -1000, 1_000_000, 7, -13, 0, 999_999_999_999]
    rev = builders.revenue_rows(spark, [(1, "4110102702", 1, a) for a in amounts])
    got = largest_remainder_allocation(rev).groupBy("line_id").agg(F.sum("share").alias("s"), F.count("*").alias("n"))
    by_line = {r.line_id: (r.s, r.n) for r in got.collect()}
    assert by_line == {i + 1: (a, 14) for i, a in enumerate(amounts)}


def test_truncation_loss_is_bounded(spark):
    amounts = [1, 99, 1000, 123_456_789, -5, -1_000_001]
    rev = builders.revenue_rows(spark, [(1, "4110102702", 1, a) for a in amounts])
    for r in allocation_loss(rev).collect():
        assert (0 <= r.lost <= 13) if r.amount >= 0 else (-13 <= r.lost <= 0)


@pytest.mark.parametrize("bad", [float("nan"), 1e30, float("inf")])
def test_cell_that_cannot_become_integer_fails(spark, bad):
    wide = builders.cost_sheet(spark, [("2025-01", 1, "URGENCIAS", {1: bad})])
    with pytest.raises(Exception, match="64-bit"):
        cost.normalize_cost_matrix(wide).collect()


def test_missing_measure_is_named(spark):
    wide = builders.cost_sheet(spark, [("2025-01", 1, "URGENCIAS", {1: 1.0})]).drop("agua")
    with pytest.raises(ValueError, match="agua"):
        cost.normalize_cost_matrix(wide)


def test_missing_drop_column_is_named(spark):
    wide = builders.cost_sheet(spark, [("2025-01", 1, "URGENCIAS", {})])
    with pytest.raises(ValueError, match="no_such_column"):
        drop_columns(wide, ["total", "no_such_column"])


def test_union_of_long_and_double_fails(spark):
    a = spark.createDataFrame([(1,)], "amount long")
    b = spark.createDataFrame([(1.0,)], "amount double")
    with pytest.raises(TypeError):
        union_all(a, b)


def test_join_of_text_with_number_fails(spark):
    facts = spark.createDataFrame([("0123",)], "k string")
    dim = spark.createDataFrame([(123, "x")], "k long, v string")
    with pytest.raises(TypeError):
        lookup_join(facts, dim, "k", ["v"])


def test_renames_are_simultaneous(spark):
    df = spark.createDataFrame([("a", "b")], "variable string, Atributo string")
    out = rename_columns(df, {"variable": "ATRIBUTO", "Atributo": "CLASIFICACION"})
    assert out.columns == ["ATRIBUTO", "CLASIFICACION"]
    assert tuple(out.first()) == ("a", "b")


def test_rank_orders_nulls_first_and_numbers_ties(spark):
    df = spark.createDataFrame([("b", 1), ("a", 2), ("a", None), (None, 5), ("a", 2)], "x string, y long")
    got = sorted((r.rank, r.x, r.y) for r in ordinal_rank(df, ["x", "y"], "rank", num_slices=3).collect())
    assert got == [(1, None, 5), (2, "a", None), (3, "a", 2), (4, "a", 2), (5, "b", 1)]


def test_sheet_schema_check_lists_51_columns(spark):
    wide = builders.cost_sheet(spark, [("2025-01", 1, "URGENCIAS", {})]).drop("pct")
    rows = {r.column: (r.role, r.present) for r in cost.sheet_schema_check(wide).collect()}
    assert len(rows) == 51
    assert rows["pct"] == ("discard", False) and rows["period"] == ("id", True)
    assert rows["agua"] == ("measure", True)


def test_late_lines_use_utc_instants(spark):
    # A January 2024 line is due 45 days after 1 February: 17 March, 00:00 UTC.
    from ledgerspark.plans.audit import late_revenue_lines

    rows = [(1, 202401, "4110102102", 1, 5, dt.datetime(2024, 3, 17, 0, 0, 1, tzinfo=dt.timezone.utc)),
            (2, 202401, "4110102102", 1, 5, dt.datetime(2024, 3, 17, 0, 0, 0, tzinfo=dt.timezone.utc)),
            (3, 202413, "4110102102", 1, 5, dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc))]
    rev = spark.createDataFrame(rows, "line_id long, period_id long, account string, carried long, "
                                      "amount long, loaded_at timestamp")
    got = [(r.line_id, r.days_late) for r in late_revenue_lines(rev).collect()]
    assert got == [(1, 0)]


def test_a_calendar_row_with_one_text_for_both_keys_counts_once(spark):
    calendar = spark.createDataFrame([("202501", 202501), ("2025-02", 202502), ("202502", 202503)], "period string, period_id long")
    none = [spark.createDataFrame([], f"{key} string") for key in ("cost_center", "concept", "account")]
    assert [tuple(r) for r in lookup_duplicate_audit(calendar, *none).collect()] == [("calendar", "202502", 2)]
