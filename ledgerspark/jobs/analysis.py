"""Runnable management, audit and allocation views over a folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.jobs import ledger
from ledgerspark.jobs.ledger import _tables
from ledgerspark.plans import allocation, audit, closing, cost, full_cost, history, labels, planning, revenue, summaries
from ledgerspark.rules import DEFAULT_REVENUE_RULES as REV

AS_OF_CUTOFF = dt.datetime(2024, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc)


def monthly_result_by_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, cost and net result per month and functional unit."""
    return summaries.monthly_result_by_unit(ledger.report_rows(spark, folder))


def cost_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Cost per month, unit and category."""
    return summaries.cost_by_category(ledger.cost_ledger(spark, folder))


def revenue_by_account_month(spark: SparkSession, folder: str) -> DataFrame:
    """Allocated revenue per account and month."""
    return summaries.revenue_by_account_month(ledger.allocate_by_weights(spark, folder))


def top_cost_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Ten costliest centres per month."""
    return summaries.top_cost_centers(ledger.cost_ledger(spark, folder))


def year_to_date_result(spark: SparkSession, folder: str) -> DataFrame:
    """Running net result per unit through the year."""
    return summaries.year_to_date_result(ledger.report_rows(spark, folder))


def month_over_month_change(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cost per unit against the previous month."""
    return summaries.month_over_month_change(ledger.cost_ledger(spark, folder))


def cost_share_by_center(spark: SparkSession, folder: str) -> DataFrame:
    """Each centre's share of its unit's monthly cost."""
    return summaries.cost_share_by_center(ledger.cost_ledger(spark, folder))


def unit_margin_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly margin per unit, ranked."""
    return summaries.unit_margin_by_year(ledger.report_rows(spark, folder))


def pooled_cost_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Where each month's pharmacy pool came from."""
    return summaries.pooled_cost_sources(ledger.filter_in(spark, folder))


def unknown_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Centres whose costs report without a functional unit."""
    return summaries.unknown_centers(ledger.classify_costs(spark, folder))


def approx_distinct_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct accounts per month."""
    return summaries.approx_distinct_accounts(_tables(spark, folder).revenue)


def revenue_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate amount quantiles per unit of the revenue ledger."""
    return summaries.amount_quantiles(ledger.revenue_ledger(spark, folder))


def heavy_revenue_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts holding at least 1% of a month's revenue lines."""
    return summaries.heavy_accounts(_tables(spark, folder).revenue)


def allocation_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Truncation loss per capitation row."""
    return allocation.allocation_loss(ledger.filter_equal(spark, folder), REV)


def capitation_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Capitation received and distributed per month."""
    return allocation.capitation_by_period(ledger.filter_equal(spark, folder), REV)


def capitation_by_target(spark: SparkSession, folder: str) -> DataFrame:
    """Capitation allocated per month and target account."""
    return allocation.capitation_by_target(ledger.filter_equal(spark, folder), REV)


def largest_remainder_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Capitation allocated so that shares add up to the amount."""
    return allocation.largest_remainder_allocation(ledger.filter_equal(spark, folder), REV)


def lookup_duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup keys listed more than once."""
    t = _tables(spark, folder)
    return audit.lookup_duplicate_audit(t.calendar, t.centers, t.concepts, t.accounts)


def unmatched_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Month keys of the facts that the calendar does not know."""
    t = _tables(spark, folder)
    return audit.unmatched_periods(ledger.pool_costs(spark, folder), t.revenue, t.calendar)


def uncategorized_cost_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled cost lines whose concept has no category."""
    t = _tables(spark, folder)
    return cost.uncategorized_lines(ledger.pool_costs(spark, folder), t.concepts)


def cost_matrix_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Cost-sheet rows the ledger cannot use, with the reason."""
    t = _tables(spark, folder)
    return audit.cost_matrix_validation(t.cost_matrix, t.calendar)


def revenue_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue rows that are unusable, with the reason."""
    t = _tables(spark, folder)
    return audit.revenue_validation(t.revenue, t.calendar)


def duplicate_revenue_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue rows loaded more than once unchanged."""
    return audit.duplicate_revenue_lines(_tables(spark, folder).revenue)


def late_revenue_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue rows loaded after their month was due to close."""
    return audit.late_revenue_lines(_tables(spark, folder).revenue, close_days=45)


def restated_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue changes through corrections, per month."""
    return audit.restated_periods(_tables(spark, folder).revenue)


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Where every peso of input revenue went, per month."""
    t = _tables(spark, folder)
    return audit.revenue_reconciliation(t.revenue, ledger.lookup_join_keys(spark, folder), REV)


def cost_outlier_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Cost cells far from their centre and concept's median."""
    return audit.cost_outlier_lines(ledger.normalize_cost_matrix(spark, folder))


def revenue_ledger_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The revenue ledger as it stood at the load cutoff."""
    t = _tables(spark, folder)
    loaded = t.revenue.filter(F.col("loaded_at") <= F.lit(AS_OF_CUTOFF))
    return revenue.revenue_ledger(loaded, t.accounts, t.calendar, REV)


def monthly_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Six-month revenue forecast per functional unit."""
    return planning.monthly_revenue_forecast(ledger.revenue_ledger(spark, folder), horizon=6)


def reciprocal_overhead_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Support-centre costs distributed to care centres by repeated allocation."""
    t = _tables(spark, folder)
    return planning.overhead_allocation(ledger.pool_costs(spark, folder), t.centers)


def full_cost_result(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly result of every centre once it bears the support centres it uses."""
    t = _tables(spark, folder)
    return full_cost.full_cost_result(
        ledger.cost_ledger(spark, folder), ledger.revenue_ledger(spark, folder), t.support_usage)


def capitation_cost_per_enrolee(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cost and capitation per enrolled patient."""
    t = _tables(spark, folder)
    return summaries.capitation_cost_per_enrolee(
        history.latest_versions(t.revenue), ledger.cost_ledger(spark, folder), t.calendar, REV.source_account)


def unit_cost_per_service(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cost per service rendered, per cost centre."""
    t = _tables(spark, folder)
    lines = t.revenue.select("line_id", "loaded_at", "period_id", "account", "carried")
    return summaries.unit_cost_per_service(
        history.latest_versions(lines), ledger.cost_ledger(spark, folder), t.accounts, t.calendar,
        REV.source_account)


def capitation_weight_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed capitation weights against each target's actual revenue share per year."""
    t = _tables(spark, folder)
    lines = t.revenue.select("line_id", "loaded_at", "period_id", "account", "amount")
    return allocation.capitation_weight_drift(history.latest_versions(lines), t.calendar, REV)


def budget_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Actual cost against budget per month, unit and category."""
    return summaries.budget_variance(ledger.cost_ledger(spark, folder), _tables(spark, folder).budget)


def income_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly income statement with the months side by side and subtotals."""
    return summaries.income_statement(ledger.report_rows(spark, folder))


def revenue_price_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly change of each account's monthly revenue, by volume and price."""
    t = _tables(spark, folder)
    return summaries.revenue_price_volume(history.latest_versions(t.revenue), t.calendar)


def label_match_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Likely lookup entries for cost centres and accounts that no lookup knows."""
    t = _tables(spark, folder)
    centers = labels.label_suggestions(ledger.cost_ledger(spark, folder), "cost_center", t.centers, "cost_center")
    accounts = labels.label_suggestions(ledger.allocate_by_weights(spark, folder), "account", t.accounts, "account",
                                        number_text=True)
    return (centers.select(F.lit("center").alias("kind"), "*")
            .unionByName(accounts.select(F.lit("account").alias("kind"), "*")))


def missing_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts and cost items that stopped posting."""
    t = _tables(spark, folder)
    return closing.missing_postings(history.latest_versions(t.revenue), ledger.normalize_cost_matrix(spark, folder), t.calendar)


def year_end_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Where each unit's yearly cost will end, seen from every month."""
    t = _tables(spark, folder)
    return closing.year_end_outlook(ledger.cost_ledger(spark, folder), t.budget, t.calendar)


def cost_behavior_by_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed cost and cost per service of each functional unit."""
    t = _tables(spark, folder)
    return closing.cost_behavior_by_unit(history.latest_versions(t.revenue), ledger.cost_ledger(spark, folder), t.accounts, t.calendar,
                                         REV.source_account)
