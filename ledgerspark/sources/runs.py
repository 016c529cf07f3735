"""Tables that are extended or refreshed run by run, as plain Parquet folders.

Every run writes its rows below ``<table>/run=<id>``. Once all its tables are
complete it adds one small file to ``finished``, which lists the periods that
it has replaced and how far it has read its input. Readers take the rows of
finished runs only, so a stopped run is never seen and is simply run again.
Runs never touch each other's files: those of untouched periods stay, and two
runs at the same time lose nothing.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.session import as_utc

_FINISHED = "period string, read_to timestamp, run string"


def in_periods(column: str, periods: Iterable[str | None]) -> Column:
    """True where text ``column`` is one of ``periods``; None stands for null and empty text."""
    wanted = set(periods)
    named = F.coalesce(F.col(column).isin([p for p in wanted if p]), F.lit(False))
    return named | F.col(column).isNull() | (F.col(column) == "") if None in wanted else named


class RunTables:
    """The tables below ``root`` that runs write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, run: str, table: str, rows: DataFrame) -> None:
        """Store the rows that ``run`` has for ``table``."""
        rows.write.parquet(posixpath.join(self.root, table, f"run={run}"))

    def write_by_period(self, run: str, table: str, rows: DataFrame) -> set[str | None]:
        """Store ``rows`` with a folder for each value of their column
        ``period``; returns these values, with None for null and empty text.

        Adaptive execution sizes the write tasks, so a period with many rows
        is split over several of them.
        """
        path = posixpath.join(self.root, table, f"run={run}")
        rows.withColumn("in_period", F.col("period")).hint("rebalance", "in_period").write.partitionBy("in_period").parquet(path)
        written = self.spark.read.schema("in_period string").parquet(path)
        return {r["in_period"] for r in written.distinct().collect()}  # one row for each month

    def finish(self, run: str, periods: Iterable[str | None] = (None,), read_to: dt.datetime | None = None) -> None:
        """Show the rows of ``run`` to readers, in place of those that earlier
        runs have for ``periods``."""
        rows = self.spark.createDataFrame([(p, read_to) for p in periods], "period string, read_to timestamp")
        rows.coalesce(1).write.parquet(posixpath.join(self.root, "finished", f"run={run}"))

    def finished(self) -> DataFrame:
        """(period, read_to, run) of all finished runs; empty before the first."""
        try:
            return self.spark.read.schema(_FINISHED).parquet(posixpath.join(self.root, "finished"))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _FINISHED)

    def periods(self) -> set[str | None]:
        """All periods that finished runs have written."""
        return {r["period"] for r in self.finished().select("period").distinct().collect()}

    def read_to(self) -> dt.datetime | None:
        """How far the finished runs have read their input."""
        return as_utc(self.finished().agg(F.max("read_to")).first()[0])

    def _rows(self, table: str, columns: str | None = None) -> DataFrame:
        reader = self.spark.read
        if columns:
            reader = reader.schema(f"{columns}, run string, in_period string")
        return reader.parquet(posixpath.join(self.root, table))

    def rows_of(self, run: str, table: str) -> DataFrame:
        """The rows that ``run`` has written, finished or not."""
        return self.spark.read.parquet(posixpath.join(self.root, table, f"run={run}"))

    def all_rows(self, table: str) -> DataFrame:
        """The rows of all finished runs."""
        return self._rows(table).join(self.finished().select("run"), "run", "left_semi").drop("run")

    def newest_rows(self, table: str) -> DataFrame:
        """The rows of the run that finished last."""
        newest = self.finished().agg(F.max("run").alias("run"))
        return self._rows(table).join(newest, "run", "left_semi").drop("run")

    def newest_periods(self, table: str, columns: str) -> DataFrame:
        """For each period the rows of the last run that replaced it.

        ``columns`` are named with their types, as a table without rows has no files."""
        newest = self.finished().groupBy("period").agg(F.max("run").alias("run")).collect()  # one row for each month
        # As plain values, runs and periods reach the scan, which opens no replaced or unfinished files.
        shown = F.lit(False)
        for run in sorted({r.run for r in newest}):
            shown |= (F.col("run") == run) & in_periods("in_period", {r.period for r in newest if r.run == run})
        return self._rows(table, columns).where(shown).drop("run", "in_period")
