"""Session settings and the shared work area of a run.

Jobs that store tables (published reports, histories, stream checkpoints)
write below the cluster's shared checkpoint folder, the one named by the
session setting ``spark.checkpoint.dir``, so every executor sees the same
files and nothing lands on a machine-local disk.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid

from pyspark.sql import SparkSession

APP_FOLDER = "ledgerspark"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below this library's folder in the shared work area."""
    return posixpath.join(checkpoint_root(spark), APP_FOLDER, *parts)


def new_run_path(spark: SparkSession, job: str) -> str:
    """A fresh, never used folder for one run of ``job``."""
    return work_path(spark, job, uuid.uuid4().hex)


def ensure_ansi(spark: SparkSession) -> None:
    """Turn on ANSI SQL mode, so integer overflow in sums fails the job
    instead of wrapping around."""
    if spark.conf.get("spark.sql.ansi.enabled", "true").lower() != "true":
        spark.conf.set("spark.sql.ansi.enabled", "true")


def use_shared_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write below ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(posixpath.join(checkpoint_root(spark), APP_FOLDER, "checkpoints"))


def as_utc(ts: dt.datetime | None) -> dt.datetime | None:
    """A collected timestamp as an explicit UTC instant.

    Spark hands timestamps to Python as naive local times; marking them as
    UTC keeps stored high-water marks independent of the process time zone.
    """
    if ts is None or ts.tzinfo is not None:
        return ts
    return ts.astimezone(dt.timezone.utc)
