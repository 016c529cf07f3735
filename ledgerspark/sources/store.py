"""Stored tables with atomic publication, built from plain Spark writes.

A ``PublishedTable`` keeps every published version in its own folder and
makes one of them current by writing a one-row commit record after the
version is completely written. Readers resolve the newest commit, so they
see either the previous or the new version, never a half-written one: a run
that stops mid-write leaves an uncommitted folder that nobody reads, and
running it again writes a fresh folder and commits that. Earlier versions
stay in place for audit and roll-back; the library never deletes them.
"""

from __future__ import annotations

import json
import posixpath
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("schema_json", T.StringType(), False),
    T.StructField("note", T.StringType(), True),
    T.StructField("committed_ms", T.LongType(), False),
])


def new_version_id() -> str:
    """A version id that sorts by creation time and never repeats."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _never_written(error: AnalysisException) -> bool:
    return error.getCondition() == "PATH_NOT_FOUND"


class PublishedTable:
    """A table at ``root`` whose readers only ever see complete versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def commits_path(self) -> str:
        return posixpath.join(self.root, "_commits")

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(posixpath.join(self.commits_path, "*"))
        except AnalysisException as error:
            if _never_written(error):
                return None
            raise

    def current(self) -> dict | None:
        """The newest commit record, or None before the first publication."""
        commits = self._commits()
        if commits is None:
            return None
        row = commits.orderBy(F.col("version").desc()).limit(1).collect()
        return row[0].asDict() if row else None

    def write_version(self, df: DataFrame) -> tuple[str, str]:
        """Write ``df`` into a fresh version folder without making it current.

        Returns ``(version, path)``. Until committed, no reader sees it.
        """
        version = new_version_id()
        path = posixpath.join(self.root, "versions", version)
        df.write.mode("errorifexists").parquet(path)
        return version, path

    def publish(self, df: DataFrame, note: str | None = None) -> str:
        """Write ``df`` as a new version and make it current; returns its id."""
        version, path = self.write_version(df)
        self.commit(version, path, df.schema, note)
        return version

    def commit(self, version: str, path: str, schema: T.StructType, note: str | None) -> None:
        """Make a written version current by adding its commit record."""
        record = [(version, path, schema.json(), note, int(time.time() * 1000))]
        (self.spark.createDataFrame(record, COMMIT_SCHEMA).coalesce(1).write.mode("errorifexists")
         .parquet(posixpath.join(self.commits_path, version)))

    def read(self) -> DataFrame:
        """The current version, with its columns in their written order."""
        cur = self.current()
        if cur is None:
            raise FileNotFoundError(f"nothing published at {self.root}")
        return self.spark.read.schema(T.StructType.fromJson(json.loads(cur["schema_json"]))).parquet(cur["path"])
