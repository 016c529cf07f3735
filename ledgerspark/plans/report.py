"""The financial report: both ledgers in one signed table, published with its
exception list, and refreshed period by period as revenue keeps loading.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.money import sum_or_zero
from ledgerspark.operators.setops import distinct_rows, union_all
from ledgerspark.plans import audit, cost, history, revenue
from ledgerspark.rules import DEFAULT_COST_RULES, DEFAULT_REVENUE_RULES, CostRules, RevenueRules
from ledgerspark.session import as_utc, use_shared_checkpoint_dir
from ledgerspark.sources.runs import RunTables, in_periods
from ledgerspark.sources.store import new_version_id
from ledgerspark.sources.tables import Tables

REPORT_TYPES = ("period_date date, period string, functional_unit string, cost_center string, concept string, "
                "amount long, category string, signed_amount long")


def financial_report(cost_ledger: DataFrame, revenue_ledger: DataFrame) -> DataFrame:
    """Cost lines and revenue lines stacked, no aggregation or order."""
    return union_all(cost_ledger, revenue_ledger)


def build_report(tables: Tables, revenue_rows: DataFrame | None = None, cost_rows: DataFrame | None = None,
                 cost_rules: CostRules = DEFAULT_COST_RULES,
                 revenue_rules: RevenueRules = DEFAULT_REVENUE_RULES) -> tuple[DataFrame, DataFrame]:
    """The report rows and the exception list over ``tables`` (optionally
    over other revenue or cost rows, such as those loaded before a cutoff)."""
    rev = tables.revenue if revenue_rows is None else revenue_rows
    wide = tables.cost_matrix if cost_rows is None else cost_rows
    calendar, accounts = tables.calendar, tables.accounts
    costs = cost.cost_ledger(wide, calendar, tables.centers, tables.concepts, cost_rules)
    revenues = revenue.revenue_ledger(rev, accounts, calendar, revenue_rules)
    allocated = revenue.allocate_by_weights(rev, revenue_rules)
    exceptions = revenue.unclassified_accounts(allocated, accounts)
    return financial_report(costs, revenues), exceptions


def summed_loads(rows: DataFrame, *by: str) -> DataFrame:
    """How many revenue ``rows`` there are for each account or each month key and
    account, as ``by`` says, and when the last of them was loaded.

    Months and accounts are few, so this is a small table however many rows
    there are, and the questions a run has about its new rows need no other.
    """
    return rows.groupBy(*by).agg(F.count(F.lit(1)).alias("lines"), F.max("loaded_at").alias("newest"))


def _write_exceptions(out: RunTables, run: str, loads: DataFrame, tables: Tables,
                      rules: RevenueRules, extend: bool) -> None:
    """Store the distinct accounts of ``loads``, with ``extend`` also those
    of the run before, and the exception list that follows from them.

    The chart of accounts is looked up anew each time, so a changed one counts
    for old revenue too, though none of it is read again.
    """
    # The list names accounts only, whatever their months and amounts.
    accounts = loads.withColumns({c: F.lit(None).cast("long") for c in ("period_id", "carried", "amount")})
    seen = revenue.allocate_by_weights(accounts, rules).select("account")
    if extend:
        seen = seen.unionByName(out.newest_rows("accounts_seen"))
    out.write(run, "accounts_seen", seen.distinct())
    out.write(run, "exceptions", revenue.unclassified_accounts(out.rows_of(run, "accounts_seen"), tables.accounts))


def publish_financial_report(tables: Tables, root: str, loaded_before: dt.datetime | None = None,
                             cost_rules: CostRules = DEFAULT_COST_RULES,
                             revenue_rules: RevenueRules = DEFAULT_REVENUE_RULES) -> RunTables:
    """Write the report split by period and the exception list, then show both
    in one step: see ``stored_report`` and the table ``exceptions`` of the result.

    ``loaded_before`` restricts revenue to rows loaded before that instant;
    the newest load time used is kept as the high-water mark for refreshes.
    """
    out, run = RunTables(tables.spark, root), new_version_id()
    rev = tables.revenue
    if loaded_before is not None:
        rev = rev.filter(F.col("loaded_at") < F.lit(loaded_before))
    report, _ = build_report(tables, rev, None, cost_rules, revenue_rules)
    periods = out.write_by_period(run, "report", report)
    use_shared_checkpoint_dir(tables.spark)
    loads = summed_loads(rev, "account").checkpoint()  # the exception list and the mark follow from it
    _write_exceptions(out, run, loads, tables, revenue_rules, extend=False)
    out.finish(run, periods | out.periods() | {None}, as_utc(loads.agg(F.max("newest")).first()[0]))
    return out


def stored_report(out: RunTables) -> DataFrame:
    """The report as the finished runs have left it."""
    return out.newest_periods("report", REPORT_TYPES)


def close_month(tables: Tables, root: str, cost_rules: CostRules = DEFAULT_COST_RULES,
                revenue_rules: RevenueRules = DEFAULT_REVENUE_RULES) -> RunTables:
    """Publish the report over usable rows, each counted once.

    Of every revenue line the latest version counts; if that one is unusable,
    no older version takes its place. Of identical cost rows one counts. The
    result has the tables ``report`` (split by period), ``exceptions``,
    ``rejected_revenue`` and ``rejected_costs``, the last two with reasons.
    All four are shown in one step, so a run that fails leaves the
    earlier ones as they were.
    """
    use_shared_checkpoint_dir(tables.spark)
    out, run = RunTables(tables.spark, root), new_version_id()
    # Three outputs need the latest versions: they are picked once.
    lines = audit.checked_revenue(history.latest_versions(tables.revenue), tables.calendar).checkpoint()
    sheet = audit.checked_cost_rows(tables.cost_matrix, tables.calendar, cost_rules)
    usable_lines = lines.where(F.col("reason").isNull()).drop("reason")
    usable_sheet = distinct_rows(sheet.where(F.col("reason").isNull()).drop("reason"))
    report, exceptions = build_report(tables, usable_lines, usable_sheet, cost_rules, revenue_rules)
    rejected = lines.where(F.col("reason").isNotNull())
    periods = out.write_by_period(run, "report", report)
    out.write(run, "exceptions", exceptions)
    out.write(run, "rejected_revenue", rejected)
    out.write(run, "rejected_costs", audit.cost_matrix_validation(tables.cost_matrix, tables.calendar, cost_rules))
    out.finish(run, periods | out.periods() | {None})
    return out


def refresh_report_periods(tables: Tables, root: str,
                           cost_rules: CostRules = DEFAULT_COST_RULES,
                           revenue_rules: RevenueRules = DEFAULT_REVENUE_RULES) -> int:
    """Bring the stored report up to date with revenue loaded after its
    high-water mark, writing only the periods that those loads touch.

    A new row touches the period its period_id maps to through the calendar,
    or the null period when it maps to none. Older revenue is read for touched
    periods only. Report, exception list and mark change in one step. Returns
    the number of new rows; with none, the stored report stays as it is.
    """
    out, run = RunTables(tables.spark, root), new_version_id()
    mark = out.read_to()
    rev = tables.revenue
    new_rows = rev if mark is None else rev.filter(F.col("loaded_at") > F.lit(mark))
    use_shared_checkpoint_dir(tables.spark)
    loads = summed_loads(new_rows, "period_id", "account").checkpoint()  # all that the steps below ask about them
    count, newest = loads.agg(sum_or_zero("lines"), F.max("newest")).first()
    if not count:
        return 0
    new_mark = as_utc(newest)
    upto = rev if new_mark is None else rev.filter(F.coalesce(F.col("loaded_at") <= F.lit(new_mark), F.lit(True)))
    months = tables.calendar.select("period_id", "period")
    # At most one entry for each month of the calendar, and the null period.
    touched = {r[0] or None for r in
               loads.select("period_id").distinct().join(months, "period_id", "left").select("period").distinct().collect()}
    listed = months.select("period_id", in_periods("period", touched).alias("is_touched")).distinct().collect()
    touched_ids = {r.period_id for r in listed if r.is_touched} - {None}
    if None in touched:
        # Rows of no known month count as well: all but those of the other months.
        other_ids = {r.period_id for r in listed} - touched_ids - {None}
        rows = upto.where(F.col("period_id").isNull() | ~F.col("period_id").isin(other_ids))
    else:
        # As plain numbers, the months reach the scan, which skips files without them.
        rows = upto.where(F.col("period_id").isin(touched_ids))
    costs = tables.cost_matrix.where(in_periods("period", touched))
    report, _ = build_report(tables, rows, costs, cost_rules, revenue_rules)
    out.write_by_period(run, "report", report.where(in_periods("period", touched)))
    _write_exceptions(out, run, loads, tables, revenue_rules, extend=mark is not None)
    out.finish(run, touched, new_mark)
    return count
