"""Connected components of a large graph, as repeated Spark joins.

Every round links each node's neighbours to the smallest of them: first the
larger ones (large star), then the smaller ones (small star). Long chains
shrink by a constant factor a round, and no node's whole neighbourhood is
ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.session import use_shared_checkpoint_dir


def _relinked(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of each node to the
    smallest member of its neighbourhood."""
    if larger:
        edges = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    lowest = edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("first"))
    lowest = lowest.select("node", F.least("node", "first").alias("first"))
    met = edges.join(lowest, edges["high"] == lowest["node"])
    if larger:
        return met.where(F.col("low") > F.col("high")).select(F.col("low").alias("high"), F.col("first").alias("low"))
    return (met.where(F.col("low") != F.col("first")).select(F.col("low").alias("high"), F.col("first").alias("low"))
            .union(lowest.select(F.col("node").alias("high"), F.col("first").alias("low"))))


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, root)`` for every node of an undirected edge list (a, b) that
    is not the smallest of its component; ``root`` is that smallest node.

    Repeated edges and self-links are fine; rows with a null end are ignored.
    An empty list gives an empty table.
    """
    use_shared_checkpoint_dir(edges.sparkSession)
    links = (edges.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint())
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        seen = state
        links = _relinked(_relinked(links, larger=True).distinct(), larger=False).distinct().checkpoint()
