"""Runnable jobs that merge revenue loads into stored tables batch by batch.

The revenue rows are taken in load-time slices, as they would arrive run
after run; one slice is merged twice to show that a repeated run changes
nothing. Tables live in the shared work area.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.jobs.ledger import _tables
from ledgerspark.jobs.publishing import output_root
from ledgerspark.plans import history, revenue
from ledgerspark.rules import DEFAULT_REVENUE_RULES as REV
from ledgerspark.session import new_run_path

UTC = dt.timezone.utc
# Load-time boundaries of the successive runs.
LOAD_SLICES = (dt.datetime(2021, 1, 1, tzinfo=UTC), dt.datetime(2023, 7, 1, tzinfo=UTC),
               dt.datetime(2025, 6, 1, tzinfo=UTC))


def _slices(rows: DataFrame) -> list[DataFrame]:
    bounds = [None, *LOAD_SLICES, None]
    out = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        part = rows
        if lo is not None:
            part = part.filter(F.col("loaded_at") >= F.lit(lo))
        if hi is not None:
            part = part.filter(F.col("loaded_at") < F.lit(hi))
        out.append(part)
    return out


def _merged(spark: SparkSession, folder: str, job: str) -> history.StoredLoads:
    loads = history.StoredLoads(spark, new_run_path(spark, job))
    parts = _slices(_tables(spark, folder).revenue)
    for part in [*parts, parts[1]]:
        loads.merge(part)
    return loads


def revenue_lines_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Current table of revenue lines, merged slice by slice."""
    return _merged(spark, folder, "revenue_lines_upsert").current()


def revenue_line_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every revenue line, merged slice by slice."""
    return _merged(spark, folder, "revenue_line_history").history()


def revenue_ledger_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue ledger extended with the rows loaded since the last call; the
    first call takes the rows in several runs."""
    t = _tables(spark, folder)
    ledger = history.IncrementalLedger(spark, output_root(spark, "revenue_ledger_incremental", folder))

    def to_ledger(rows: DataFrame) -> DataFrame:
        return revenue.revenue_ledger(rows, t.accounts, t.calendar, REV)

    for upto in (*LOAD_SLICES, None):
        ledger.run(t.revenue, to_ledger, upto=upto)
    return ledger.read()


def revenue_ledger_current(spark: SparkSession, folder: str) -> DataFrame:
    """The revenue ledger over the latest version of each line."""
    t = _tables(spark, folder)
    return revenue.revenue_ledger(history.latest_versions(t.revenue), t.accounts, t.calendar, REV)
