"""Runnable streaming jobs over a folder of tables.

Each job streams the fact table's files from the folder until everything
present has been processed (``availableNow``), then returns what the sink
holds, read back as a batch DataFrame. Checkpoints and outputs live in the
shared work area, in one place for each input folder, so the next call goes on
where the last one ended.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.jobs.ledger import _tables
from ledgerspark.jobs.publishing import output_root
from ledgerspark.sources.store import PublishedTable
from ledgerspark.streaming import ledger_streams as ls


def revenue_ledger_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue ledger lines produced as revenue rows arrive."""
    t = _tables(spark, folder)
    root = output_root(spark, "revenue_ledger_stream", folder)
    lines = ls.revenue_ledger_lines(ls.read_table_stream(spark, folder, "revenue"), t.accounts, t.calendar)
    out = posixpath.join(root, "lines")
    ls.run_to_files(lines, out, posixpath.join(root, "checkpoint")).awaitTermination()
    return spark.read.schema(lines.schema).parquet(out)


def exception_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Unclassified accounts flagged once, at their first line."""
    t = _tables(spark, folder)
    root = output_root(spark, "exception_stream", folder)
    triples = ls.unclassified_triples(ls.read_table_stream(spark, folder, "revenue"), t.accounts)
    out = posixpath.join(root, "exceptions")
    ls.run_to_files(triples, out, posixpath.join(root, "checkpoint")).awaitTermination()
    return spark.read.schema(triples.schema).parquet(out)


def monthly_revenue_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running revenue per month and unit, kept in a keyed table."""
    t = _tables(spark, folder)
    root = output_root(spark, "monthly_revenue_stream", folder)
    totals = ls.monthly_revenue_totals(ls.read_table_stream(spark, folder, "revenue"), t.accounts, t.calendar)
    table = PublishedTable(spark, posixpath.join(root, "totals"))
    ls.run_upserts(totals, table, ["period", "functional_unit"],
                   posixpath.join(root, "checkpoint")).awaitTermination()
    if table.current() is None:
        return spark.createDataFrame([], totals.schema)
    return table.read()


def late_revenue_window_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly load totals per account, with a 14-day lateness watermark."""
    root = output_root(spark, "late_revenue_window_stream", folder)
    weekly = ls.weekly_load_totals(ls.read_table_stream(spark, folder, "revenue"))
    out = posixpath.join(root, "weeks")
    ls.run_to_files(weekly, out, posixpath.join(root, "checkpoint")).awaitTermination()
    return spark.read.schema(weekly.schema).parquet(out)


def cost_ledger_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The cost ledger kept current as sheet rows arrive: ordinary lines are
    appended, the pharmacy pool is a running total per period."""
    t = _tables(spark, folder)
    root = output_root(spark, "cost_ledger_stream", folder)
    lines_out = posixpath.join(root, "lines")
    pool = PublishedTable(spark, posixpath.join(root, "pool"))
    lines = ls.cost_lines_unpooled(ls.read_table_stream(spark, folder, "cost_matrix"),
                                   t.calendar, t.centers, t.concepts)
    totals = ls.pool_running_totals(ls.read_table_stream(spark, folder, "cost_matrix"))
    q1 = ls.run_to_files(lines, lines_out, posixpath.join(root, "checkpoint-lines"))
    q2 = ls.run_upserts(totals, pool, ["period"], posixpath.join(root, "checkpoint-pool"))
    q1.awaitTermination()
    q2.awaitTermination()
    appended = spark.read.schema(lines.schema).parquet(lines_out)
    if pool.current() is None:
        return appended
    return appended.unionByName(ls.classify_pool(pool.read(), t.calendar, t.centers, t.concepts))
