"""Exact medians of groups of any size.

A window over a group sorts the whole group in one task. Here the values are
split into ranges, so that a large group lies in many tasks; running counts
of the ranges tell in which one the middle falls, and only that one is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators.columns import quoted
from ledgerspark.session import use_shared_checkpoint_dir


def lower_medians(counted: DataFrame, groups: Sequence[str], value: str, copies: str,
                  median_col: str = "median", count_col: str = "n",
                  num_slices: int | None = None) -> DataFrame:
    """One row per group with the lower median of ``value`` and the number of rows.

    ``counted`` has a row for each value of a group and how often it occurs in
    ``copies``; a value may be spread over several rows. The lower median of n
    values is the one at place ceil(n / 2) in ascending order. Null values are
    left out, and null group keys form groups. The values are split into
    ``num_slices`` ranges, by default as many as their size asks for.
    """
    use_shared_checkpoint_dir(counted.sparkSession)
    names = [f"__g{i}" for i in range(len(groups))]
    rows = counted.select(*[quoted(g).alias(n) for g, n in zip(groups, names)],
                          quoted(value).alias("__value"), quoted(copies).alias("__copies"))
    slices = [num_slices] if num_slices else []
    # Stored once: a task that is run again must find the same ranges.
    sliced = (rows.where(F.col("__value").isNotNull()).repartitionByRange(*slices, *names, "__value")
              .withColumn("__slice", F.spark_partition_id()).checkpoint())
    group = Window.partitionBy(*names)
    middle = F.ceil(F.col("__n") / 2)
    before = F.col("__upto") - F.col("__rows")
    holding = (sliced.groupBy(*names, "__slice").agg(F.sum("__copies").alias("__rows"))
               .withColumn("__n", F.sum("__rows").over(group))
               .withColumn("__upto", F.sum("__rows").over(group.orderBy("__slice")))
               .where((before < middle) & (F.col("__upto") >= middle))
               .select(*[F.col(n).alias(f"{n}h") for n in names], F.col("__slice").alias("__held"),
                       "__n", before.alias("__before")))
    same = F.col("__slice") == F.col("__held")
    for n in names:
        same = same & F.col(n).eqNullSafe(F.col(f"{n}h"))
    place = F.col("__before") + F.sum("__copies").over(group.orderBy("__value"))
    reached = sliced.join(holding, same).withColumn("__place", place).where(F.col("__place") >= middle)
    return reached.groupBy(*names, "__n").agg(F.min("__value").alias("__median")).select(
        *[F.col(n).alias(g) for g, n in zip(groups, names)],
        F.col("__median").alias(median_col), F.col("__n").alias(count_col))
