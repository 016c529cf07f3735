"""Export job: the report as a period-partitioned table and as workbooks."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.jobs.ledger import _tables
from ledgerspark.jobs.publishing import output_root
from ledgerspark.operators.columns import rename_columns
from ledgerspark.plans import report as report_plan
from ledgerspark.rules import MAX_SHEET_ROWS, REPORT_COLUMNS, REPORT_HEADERS
from ledgerspark.sources.runs import RunTables
from ledgerspark.sources.store import PublishedTable, new_version_id
from ledgerspark.sources.workbook import write_workbooks


def export_report(report: DataFrame, root: str, max_rows: int = MAX_SHEET_ROWS) -> tuple[DataFrame, PublishedTable]:
    """Publish ``report`` partitioned by period below ``root``, then write one
    workbook per (period, functional_unit) from the published copy, with the
    report's spreadsheet headers.

    Returns the published report and the workbook index (path, rows, sheets of
    each workbook). The index is stored, so the workbooks are written once.
    """
    spark = report.sparkSession
    store, run = RunTables(spark, posixpath.join(root, "table")), new_version_id()
    store.finish(run, store.write_by_period(run, "report", report.select(*REPORT_COLUMNS)) | store.periods() | {None})
    table = report_plan.stored_report(store)
    folder = posixpath.join(root, "workbooks", run)
    headers = dict(zip(REPORT_COLUMNS, REPORT_HEADERS))
    keys = ["period", "functional_unit"]
    keyed = rename_columns(table, headers).withColumns({k: F.col(headers[k]) for k in keys})
    summary = write_workbooks(keyed, folder, keys, sheet="Informe", max_rows=max_rows, columns=REPORT_HEADERS)
    index = PublishedTable(spark, posixpath.join(root, "workbook_index"))
    index.publish(summary)
    return table, index


def report_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the report as a table and as workbooks; returns the table read back."""
    tables = _tables(spark, folder)
    report, _ = report_plan.build_report(tables)
    table, _ = export_report(report, output_root(spark, "report_sink", folder))
    return table
