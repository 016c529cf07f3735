"""Budget, income statement, price and volume, label suggestions and the month
end on small tables made up for the tests, against results worked out by hand."""

import datetime as dt

import pytest

from ledgerspark.plans import audit, summaries
from ledgerspark.plans.labels import label_suggestions, plain_label
from ledgerspark.plans.report import close_month, stored_report
from ledgerspark.sources.runs import RunTables
from ledgerspark.sources.tables import BUDGET_SCHEMA, CALENDAR_SCHEMA, REVENUE_SCHEMA
from tests.builders import cost_sheet, golden_tables

UTC = dt.timezone.utc
REPORT = ("period_date date, period string, functional_unit string, cost_center string, concept string, "
          "amount long, category string, signed_amount long")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_budget_variance_keeps_groups_of_either_side(spark):
    costs = spark.createDataFrame([
        (None, "2025-01", "URGENCIAS", None, None, 70, "DIRECTO", -70),
        (None, "2025-01", "URGENCIAS", None, None, 50, "DIRECTO", -50),
        (None, "2025-01", None, None, None, 5, "DIRECTO", -5)], REPORT)
    budget = spark.createDataFrame([
        (1, "2025-01", "URGENCIAS", "DIRECTO", 120), (2, "2025-01", "URGENCIAS", "DIRECTO", -20),
        (3, "2025-01", None, "DIRECTO", None), (4, "2025-01", "URGENCIAS ", "DIRECTO", 9)], BUDGET_SCHEMA)
    assert _rows(summaries.budget_variance(costs, budget)) == sorted([
        ("2025-01", "URGENCIAS", "DIRECTO", 120, 100, 20, 0.2),
        ("2025-01", None, "DIRECTO", 5, 0, 5, None),
        ("2025-01", "URGENCIAS ", "DIRECTO", 0, 9, -9, -1.0)], key=repr)


def test_income_statement_tells_null_groups_from_subtotals(spark):
    jan, mar = dt.date(2025, 1, 1), dt.date(2025, 3, 1)
    report = spark.createDataFrame([
        (jan, "a", "U", "c", "X", 10, "Ingresos", 10), (mar, "b", "U", "c", "X", 4, "Ingresos", 4),
        (jan, "a", "U", "c", None, 3, "DIRECTO", -3), (jan, "a", None, "c", "X", None, "DIRECTO", None),
        (None, "z", "U", "c", "X", 7, "Ingresos", 7)], REPORT)
    got = [(r.year, r.level, r.functional_unit, r.category, r.concept, r.m01, r.m03, r.total)
           for r in summaries.income_statement(report).collect()]
    assert sorted(got, key=repr) == sorted([
        (2025, "concept", "U", "Ingresos", "X", 10, 4, 14), (2025, "concept", "U", "DIRECTO", None, -3, 0, -3),
        (2025, "concept", None, "DIRECTO", "X", 0, 0, 0), (None, "concept", "U", "Ingresos", "X", 0, 0, 7),
        (2025, "category", "U", "Ingresos", None, 10, 4, 14), (2025, "category", "U", "DIRECTO", None, -3, 0, -3),
        (2025, "category", None, "DIRECTO", None, 0, 0, 0), (None, "category", "U", "Ingresos", None, 0, 0, 7),
        (2025, "unit", "U", None, None, 7, 4, 11), (2025, "unit", None, None, None, 0, 0, 0),
        (None, "unit", "U", None, None, 0, 0, 7),
        (2025, "year", None, None, None, 7, 4, 11), (None, "year", None, None, None, 0, 0, 7)], key=repr)


def test_price_and_volume_add_up_to_the_change(spark):
    calendar = spark.createDataFrame([
        ("2024-01", 202401, dt.date(2024, 1, 1)), ("2025-01", 202501, dt.date(2025, 1, 1)),
        ("2025-02", 202502, dt.date(2025, 2, 1))], CALENDAR_SCHEMA)
    lines = [(202401, "a", 3, 100), (202501, "a", 2, 90),             # -1 x 100 / 3 = -33.3
             (202401, "stopped", 4, 50), (202501, "new", 5, 60),
             (202401, "big", 3, 4 * 10**18), (202501, "big", 5, 4 * 10**18),  # the product has 19 digits and more
             (202502, "a", 1, 1), (202501, None, 1, 1), (None, "a", 1, 1)]
    at = dt.datetime(2025, 3, 1, tzinfo=UTC)
    revenue = spark.createDataFrame([(i, p, a, c, m, at) for i, (p, a, c, m) in enumerate(lines)], REVENUE_SCHEMA)
    third = 2 * 4 * 10**18 // 3
    assert _rows(summaries.revenue_price_volume(revenue, calendar)) == sorted([
        (202501, "a", 2, 3, 90, 100, -10, -33, 23),
        (202501, "stopped", 0, 4, 0, 50, -50, -50, 0),
        (202501, "new", 5, 0, 60, 0, 60, 60, 0),
        (202501, "big", 5, 3, 4 * 10**18, 4 * 10**18, 0, third, -third)], key=repr)


def test_plain_labels_differ_in_letters_only():
    assert plain_label(" Señal \tÁREA　") == plain_label("SENAL area") == "senal area"
    assert plain_label("AB") != plain_label("A B")


def test_label_suggestions(spark):
    lines = spark.createDataFrame([
        ("41.0", 5), (" 41", None), ("41", 9), ("77", 1), ("77", 2), (None, 3)], "account string, amount long")
    lookup = spark.createDataFrame([("41",), ("41 ",), ("41",), (None,)], "account string")
    assert _rows(label_suggestions(lines, "account", lookup, "account", number_text=True)) == sorted([
        ("41.0", "41", 1, 5), ("41.0", "41 ", 1, 5), (" 41", "41", 1, 0), (" 41", "41 ", 1, 0), ("77", None, 2, 3)], key=repr)
    assert ("41.0", None, 1, 5) in _rows(label_suggestions(lines, "account", lookup, "account"))


class _Given:
    """Tables built by a test, by name."""

    def __init__(self, spark, frames):
        self.spark = spark
        self.__dict__.update(frames)


def test_month_end_counts_rows_once_and_publishes_all_or_nothing(spark, tmp_path, monkeypatch):
    frames = golden_tables(spark)
    once = cost_sheet(spark, [("ENERO", 1, "URGENCIAS", {1: 1000.9}), ("ENERO", None, "URGENCIAS", {1: 5.0}),
                              ("ABRIL", 1, "URGENCIAS", {1: 6.0})])
    first, later = dt.datetime(2025, 2, 1, tzinfo=UTC), dt.datetime(2025, 2, 2, tzinfo=UTC)
    loads = spark.createDataFrame([
        (1, 1, "4110102102", 1, 500, first), (2, 1, "4110102102", 1, 40, first),
        (2, 1, "4110102102", 1, None, later),  # unusable, and the older version stays away
        (3, 1, "9999999999", 1, 60, first)], REVENUE_SCHEMA)
    frames |= {"cost_matrix": once.union(once), "revenue": loads.union(loads)}
    tables = _Given(spark, frames)
    out = close_month(tables, str(tmp_path))
    assert sorted(r.amount for r in stored_report(out).collect()) == [500, 1000]
    assert [r.account for r in out.newest_rows("exceptions").collect()] == ["9999999999"]
    assert [(r.line_id, r.reason) for r in out.newest_rows("rejected_revenue").collect()] == [(2, "null_amount")]
    assert sorted(r.reason for r in out.newest_rows("rejected_costs").collect()) == [
        "null_position", "null_position", "repeated", "unknown_period", "unknown_period"]

    def stopped(*_):
        raise RuntimeError("stopped before the end")

    def shown():
        tables = [stored_report(out), *[out.newest_rows(name) for name in ("exceptions", "rejected_revenue", "rejected_costs")]]
        return [sorted(map(str, t.collect())) for t in tables]

    before = shown()
    with monkeypatch.context() as patch:
        patch.setattr(RunTables, "finish", stopped)
        with pytest.raises(RuntimeError):
            close_month(tables, str(tmp_path))
    assert shown() == before


def test_running_results_changes_and_margins(spark):
    jan, feb, mar = (dt.date(2025, m, 1) for m in (1, 2, 3))
    report = spark.createDataFrame([
        (jan, "a", "U", "c", "X", 10, "Ingresos", 10), (jan, "a", "U", "c", "Y", 4, "DIRECTO", -4),
        (mar, "c", "U", "c", "Y", 5, "DIRECTO", -5), (feb, "b", "V", "c", "Y", 1, "DIRECTO", -1),
        (dt.date(2026, 1, 1), "d", "U", "c", "X", 2, "Ingresos", 2), (None, "z", "U", "c", "X", 9, "Ingresos", 9)], REPORT)
    ytd = summaries.year_to_date_result(report).where("functional_unit = 'U'").orderBy("period_date")
    assert [(r.month, r.ytd) for r in ytd.collect()] == [(6, 6), (-5, 1), (2, 2)]
    change = summaries.month_over_month_change(report.where("category = 'DIRECTO'")).where("functional_unit = 'U'")
    # No cost in February: March has no previous month to compare with.
    assert sorted((r.period_date, r.amount, r.previous) for r in change.collect()) == [(jan, 4, None), (mar, 5, None)]
    margins = summaries.unit_margin_by_year(report).orderBy("year", "rank").collect()
    assert [(r.year, r.functional_unit, r.margin, r.margin_ratio) for r in margins] == [
        (2025, "U", 1, 0.1), (2025, "V", -1, None), (2026, "U", 2, 1.0)]


def test_restated_months_count_corrected_lines_only(spark):
    first, later = dt.datetime(2025, 2, 1, tzinfo=UTC), dt.datetime(2025, 2, 2, tzinfo=UTC)
    loads = spark.createDataFrame([
        (1, 1, "a", 1, 100, first), (1, 2, "a", 1, 70, later),  # corrected, and moved to month 2
        (2, 1, "a", 1, 50, first), (2, 1, "a", 1, 50, first),   # a copy is no correction
        (3, 2, "a", 1, None, first), (3, 2, "a", 1, 5, later)], REVENUE_SCHEMA)
    assert [tuple(r) for r in audit.restated_periods(loads).collect()] == [(2, 2, 100, 75, -25)]
