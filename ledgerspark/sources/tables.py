"""Declared schemas of the input tables and typed Parquet readers.

Reading with a declared schema, instead of inferring one, keeps account codes
as text and fails early when a file holds a column of another type. Parquet
scans keep filter pushdown and column pruning, so a job that needs three
columns of the 51-column cost sheet reads only those three.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerspark.rules import COST_DISCARDED_COLUMNS, COST_MEASURES

_S = T.StringType()
_L = T.LongType()
_D = T.DoubleType()

COST_MATRIX_SCHEMA = T.StructType(
    [T.StructField("period", _S), T.StructField("position", _L), T.StructField("cost_center", _S),
     T.StructField("area", _S)]
    + [T.StructField(m, _D) for m in COST_MEASURES]
    + [T.StructField(c, _D) for c in COST_DISCARDED_COLUMNS if c != "area"]
)

REVENUE_SCHEMA = T.StructType([
    T.StructField("line_id", _L),
    T.StructField("period_id", _L),
    T.StructField("account", _S),
    T.StructField("carried", _L),
    T.StructField("amount", _L),
    T.StructField("loaded_at", T.TimestampType()),
])

CALENDAR_SCHEMA = T.StructType([
    T.StructField("period", _S),
    T.StructField("period_id", _L),
    T.StructField("period_date", T.DateType()),
])

CENTERS_SCHEMA = T.StructType([
    T.StructField("cost_center", _S),
    T.StructField("functional_unit", _S),
])

CONCEPTS_SCHEMA = T.StructType([
    T.StructField("concept", _S),
    T.StructField("category", _S),
])

ACCOUNTS_SCHEMA = T.StructType([
    T.StructField("account", _S),
    T.StructField("concept", _S),
    T.StructField("functional_unit", _S),
    T.StructField("cost_center", _S),
])

BUDGET_SCHEMA = T.StructType([
    T.StructField("budget_id", _L),
    T.StructField("period", _S),
    T.StructField("functional_unit", _S),
    T.StructField("category", _S),
    T.StructField("amount", _L),
])

SUPPORT_USAGE_SCHEMA = T.StructType([
    T.StructField("usage_id", _L),
    T.StructField("period", _S),
    T.StructField("provider", _S),
    T.StructField("receiver", _S),
    T.StructField("quantity", _L),
])

SCHEMAS = {
    "cost_matrix": COST_MATRIX_SCHEMA,
    "revenue": REVENUE_SCHEMA,
    "calendar": CALENDAR_SCHEMA,
    "centers": CENTERS_SCHEMA,
    "concepts": CONCEPTS_SCHEMA,
    "accounts": ACCOUNTS_SCHEMA,
    "budget": BUDGET_SCHEMA,
    "support_usage": SUPPORT_USAGE_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (``<folder>/<name>.parquet``)."""
    return os.path.join(folder, f"{name}.parquet")


def stored_columns(spark: SparkSession, folder: str, name: str) -> list[str]:
    """The columns that the files of table ``name`` really hold."""
    return spark.read.parquet(table_path(folder, name)).columns


class Tables:
    """The input tables of one data folder, read lazily by name.

    Tables are read with their declared schema: a column stored with another
    type makes the scan fail instead of silently converting it. Only declared
    columns that the files really hold, under exactly that name, are there: a
    job that needs an absent one fails instead of reading nulls. Which ones
    they hold is looked up once for each table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._schemas: dict[str, T.StructType] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._schemas:
            stored = stored_columns(self.spark, self.folder, name)
            self._schemas[name] = T.StructType([f for f in SCHEMAS[name] if f.name in stored])
        return self.spark.read.schema(self._schemas[name]).parquet(table_path(self.folder, name))
