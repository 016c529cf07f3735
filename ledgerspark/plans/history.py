"""Revenue line versions: current table, full history and incremental ledger.

A revenue line (``line_id``) can be loaded several times: exact repeats,
and corrections loaded later with another amount. These stored tables merge
new loads batch by batch:

* ``StoredLoads`` keeps all loaded rows and gives the latest version of each
  line, or every version with its validity interval;
* ``IncrementalLedger`` appends the ledger lines of newly loaded rows.

A merge writes only its own batch. Versions are told apart
when the table is read, so merging a batch again, or again after a stop, gives
the same result, and a stopped merge loses nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.session import as_utc
from ledgerspark.sources.runs import RunTables
from ledgerspark.sources.store import new_version_id

REVENUE_COLUMNS = ("line_id", "period_id", "account", "carried", "amount", "loaded_at")


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per ``line_id``: the version with the greatest ``loaded_at``.

    The maximum of a struct led by ``loaded_at`` picks that version; it is
    combined on the map side, so a line loaded many times is reduced before
    the shuffle. Rows equal in (line_id, loaded_at) are copies, so ties
    between them do not matter.
    """
    others = [c for c in rows.columns if c not in ("line_id", "loaded_at")]
    latest = rows.groupBy("line_id").agg(F.max(F.struct("loaded_at", *others)).alias("__v"))
    return latest.select("line_id", *[F.col(f"__v.{c}").alias(c) for c in ["loaded_at", *others]]).select(
        *rows.columns)


def version_history(rows: DataFrame) -> DataFrame:
    """Every distinct (line_id, loaded_at) version with its number and
    validity interval [valid_from, valid_to); the latest is current.

    Exact copies are collapsed first, combined before they move; what is left
    of a line is one row for each of its load times.
    """
    by_load = Window.partitionBy("line_id").orderBy("loaded_at")
    return (rows.dropDuplicates(["line_id", "loaded_at"])
            .withColumn("version", F.row_number().over(by_load))
            .withColumn("valid_to", F.lead("loaded_at").over(by_load))
            .select("line_id", "version", "period_id", "account", "carried", "amount",
                    F.col("loaded_at").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current")))


class StoredLoads:
    """All loaded revenue rows, batch by batch, as one stored table."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = RunTables(spark, root)

    def merge(self, batch: DataFrame) -> None:
        """Add a batch of loaded rows. Only the batch is written; until that
        is finished no reader sees it, so a stopped merge is simply run again."""
        run = new_version_id()
        self.store.write(run, "loads", batch.select(*REVENUE_COLUMNS))
        self.store.finish(run)

    def current(self) -> DataFrame:
        """The latest version of each line."""
        return latest_versions(self.store.all_rows("loads"))

    def history(self) -> DataFrame:
        """Every version of each line with its validity interval."""
        return version_history(self.store.all_rows("loads"))


class IncrementalLedger:
    """Ledger lines appended run by run for rows loaded after a high-water mark.

    A run writes its lines and then, in one step, shows them and moves the
    mark. A run stopped before that leaves nothing visible and is simply run
    again. Only one run at a time may extend a ledger.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.store = RunTables(spark, root)

    def run(self, revenue: DataFrame, to_ledger, upto: dt.datetime | None = None) -> int:
        """Process rows with mark < loaded_at <= ``upto`` (all newer rows
        when None); returns how many rows the run took."""
        rows, mark = revenue, self.store.read_to()
        if mark is not None:
            rows = rows.filter(F.col("loaded_at") > F.lit(mark))
        if upto is not None:
            rows = rows.filter(F.col("loaded_at") <= F.lit(upto))
        taken, newest = rows.agg(F.count(F.lit(1)), F.max("loaded_at")).first()
        if taken or mark is None:
            run = new_version_id()
            self.store.write(run, "lines", to_ledger(rows))
            self.store.finish(run, read_to=as_utc(newest))
        return taken

    def read(self) -> DataFrame:
        return self.store.all_rows("lines")
