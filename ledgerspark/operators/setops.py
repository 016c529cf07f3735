"""Union and distinct with the report's strictness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(*frames: DataFrame) -> DataFrame:
    """Stack frames by column name, keeping every row.

    All frames must have the same column names and types. Spark's
    ``unionByName`` would widen a bigint amount to double; here a mismatch is
    an error.
    """
    if not frames:
        raise ValueError("union_all needs at least one frame")
    first = frames[0]
    want = {f.name: f.dataType for f in first.schema.fields}
    for other in frames[1:]:
        got = {f.name: f.dataType for f in other.schema.fields}
        if set(got) != set(want):
            raise ValueError(f"union columns differ: {sorted(set(got) ^ set(want))}")
        bad = [n for n in want if got[n] != want[n]]
        if bad:
            detail = ", ".join(f"{n}: {want[n].simpleString()} vs {got[n].simpleString()}" for n in bad)
            raise TypeError(f"union column types differ: {detail}")
    out = first
    for other in frames[1:]:
        out = out.unionByName(other)
    return out


def distinct_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct row; nulls compare equal.

    Spark aggregates partially before the shuffle, so a hot repeated row is
    collapsed on the map side and never concentrates in one task.
    """
    return df.distinct()


def repeated_rows(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Each distinct row that occurs two or more times, with its count.

    Rows are first counted by a 64-bit hash of all columns, which shuffles
    only (hash, count) pairs combined on the map side; only rows whose hash
    occurs twice or more are then grouped by their full value, so wide rows
    cross the network only when they may be repeats. Hash collisions only
    add candidates; the exact grouping decides.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    hashed = df.withColumn("__h", F.xxhash64(*cols))
    candidates = (hashed.groupBy("__h").agg(F.count(F.lit(1)).alias("__n"))
                  .filter(F.col("__n") >= 2).select("__h"))
    maybe = hashed.join(candidates, "__h", "left_semi").drop("__h")
    return maybe.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col)).filter(F.col(count_col) >= 2)
