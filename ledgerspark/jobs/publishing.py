"""Publishing jobs: the report, its exception list and audit tables.

Outputs go below the shared work area (``spark.checkpoint.dir``), at a
location fixed per input folder, so running a job again replaces its
previous output atomically through a new committed version.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.jobs import analysis, ledger
from ledgerspark.jobs.ledger import _tables
from ledgerspark.plans import report as report_plan
from ledgerspark.plans import revenue as rev_plan
from ledgerspark.rules import DEFAULT_REVENUE_RULES as rules
from ledgerspark.session import new_run_path, work_path
from ledgerspark.sources.runs import RunTables
from ledgerspark.sources.store import PublishedTable, new_version_id


def output_root(spark: SparkSession, job: str, folder: str) -> str:
    """Stable output location of ``job`` for the input ``folder``."""
    tag = hashlib.sha1(folder.encode()).hexdigest()[:12]
    return work_path(spark, job, tag)


def financial_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the report (partitioned by period) and its exception list;
    returns the published report read back."""
    root = output_root(spark, "financial_report", folder)
    tables = _tables(spark, folder)
    out = report_plan.publish_financial_report(tables, root)
    return report_plan.stored_report(out)


def financial_report_restart(spark: SparkSession, folder: str) -> DataFrame:
    """A report run that stops after writing part of its output, then the
    same run again and once more: the published report is one complete copy."""
    root = new_run_path(spark, "financial_report_restart")
    tables = _tables(spark, folder)
    # The stopped run had written its cost lines but never finished.
    RunTables(spark, root).write_by_period(new_version_id(), "report", ledger.cost_ledger(spark, folder))
    report_plan.publish_financial_report(tables, root)
    return report_plan.stored_report(report_plan.publish_financial_report(tables, root))


def month_end_close(spark: SparkSession, folder: str) -> DataFrame:
    """Close the books: publish the report over usable rows, with its exception
    list and the rejected rows; returns the published report read back."""
    tables = _tables(spark, folder)
    return report_plan.stored_report(report_plan.close_month(tables, output_root(spark, "month_end_close", folder)))


def exception_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Store the unclassified-account list, replacing the previous one."""
    table = PublishedTable(spark, output_root(spark, "exception_sink", folder))
    table.publish(ledger.unclassified_accounts(spark, folder))
    return table.read()


def _quarantine(spark: SparkSession, job: str, folder: str, rows: DataFrame) -> DataFrame:
    table = PublishedTable(spark, output_root(spark, job, folder))
    table.publish(rows)
    return table.read()


def dropped_cost_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the cost lines dropped for lack of a category."""
    return _quarantine(spark, "dropped_cost_lines", folder, analysis.uncategorized_cost_lines(spark, folder))


def cost_matrix_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine unusable cost-sheet rows with their reasons."""
    return _quarantine(spark, "cost_matrix_validation", folder, analysis.cost_matrix_findings(spark, folder))


def revenue_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine unusable revenue rows with their reasons."""
    return _quarantine(spark, "revenue_validation", folder, analysis.revenue_findings(spark, folder))


REFRESH_CUTOFF = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)


def report_period_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the report over revenue loaded before a cutoff, then refresh it
    with the later loads, writing only the periods they touch. Later calls
    refresh the report stored by the first one."""
    root = output_root(spark, "report_period_refresh", folder)
    tables = _tables(spark, folder)
    stored = RunTables(spark, root)
    if not stored.periods():
        report_plan.publish_financial_report(tables, root, loaded_before=REFRESH_CUTOFF)
    report_plan.refresh_report_periods(tables, root)
    return report_plan.stored_report(stored)


def revenue_only_report(spark: SparkSession, folder: str) -> DataFrame:
    """The revenue run on its own: stores the capitation shares, the
    recombined revenue lines and the exception list for inspection, and
    returns the revenue ledger. No cost input is read."""
    t = _tables(spark, folder)
    root = output_root(spark, "revenue_only_report", folder)
    weights = rev_plan.inline_weights(spark, rules)
    shares = rev_plan.capitation_shares(rev_plan.capitation_rows(t.revenue, rules), weights)
    allocated = rev_plan.allocate_by_weights(t.revenue, rules, weights)
    PublishedTable(spark, posixpath.join(root, "capitation_shares")).publish(shares)
    PublishedTable(spark, posixpath.join(root, "recombined_lines")).publish(allocated)
    PublishedTable(spark, posixpath.join(root, "exceptions")).publish(rev_plan.unclassified_accounts(allocated, t.accounts))
    return rev_plan.revenue_ledger(t.revenue, t.accounts, t.calendar, rules)
