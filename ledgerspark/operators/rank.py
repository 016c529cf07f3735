"""Ordinal numbering (1..n, ties get distinct numbers) without a one-task window.

``row_number()`` over a window with no partition moves every row into a
single task, and over a hot group it moves that whole group into one task.
Here rows are range-partitioned on the full sort key instead, so a large
group is split over many tasks by the sampled range boundaries. Each task
sorts its slice and numbers it locally; a small table of per-slice counts
(at most one row per slice and group) then gives each slice its offset.
Unlike ``row_number()``, this also works for groups larger than one task's
memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators.columns import quoted
from ledgerspark.session import use_shared_checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def _order(c: str | Column, descending: bool) -> Column:
    col = quoted(c) if isinstance(c, str) else c
    return col.desc_nulls_last() if descending else col.asc_nulls_first()


def ordinal_rank(
    df: DataFrame,
    order_by: Sequence[str | Column],
    rank_col: str = "rank",
    partition_by: Sequence[str] = (),
    descending: bool = False,
    num_slices: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: 1..n in ``order_by`` order within each ``partition_by``
    group (the whole frame when empty).

    Ascending order puts nulls first; descending order puts them last.
    Rows equal in every ordering column take consecutive numbers in an
    unspecified order. Nulls in ``partition_by`` form one group.
    """
    spark = df.sparkSession
    n = num_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = list(partition_by)
    keys = [quoted(g).asc_nulls_first() for g in groups] + [_order(c, descending) for c in order_by]
    use_shared_checkpoint_dir(spark)
    # The slices are materialized once (a reliable checkpoint in the shared
    # checkpoint folder): the per-slice counts and the numbered rows must see
    # the same range boundaries and row positions, even if upstream stages
    # would produce rows in another order when recomputed after a lost task.
    sliced = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("__id", F.monotonically_increasing_id())
        .withColumn("__slice", F.shiftright(F.col("__id"), 33))
        .withColumn("__pos", F.col("__id").bitwiseAND(F.lit(_LOW_BITS)))
        .drop("__id")
        .checkpoint(eager=True)
    )
    per_slice = sliced.groupBy("__slice", *[quoted(g) for g in groups]).agg(
        F.count(F.lit(1)).alias("__cnt"), F.min("__pos").alias("__start"))
    before = Window.partitionBy(*[quoted(g) for g in groups]).orderBy("__slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_slice.select(
        "__slice", *[quoted(g).alias(f"__g{i}") for i, g in enumerate(groups)], "__start",
        F.coalesce(F.sum("__cnt").over(before), F.lit(0)).alias("__offset"))
    if not groups:
        # At most one row per slice: its size is bounded by the slice count.
        offsets = F.broadcast(offsets)
    cond = [sliced["__slice"] == offsets["__slice"]] + [
        sliced[f"`{g}`"].eqNullSafe(offsets[f"__g{i}"]) for i, g in enumerate(groups)]
    joined = sliced.join(offsets, cond, "inner")
    rank = (offsets["__offset"] + sliced["__pos"] - offsets["__start"] + 1).cast("long")
    return joined.select(*[sliced[f"`{c}`"] for c in df.columns], rank.alias(rank_col))
