"""Merkle manifest of a dataset: one digest for all rows, one proof for each.

The rows of each partition (such as a language) are the leaves of a binary
hash tree, and the tops of these trees are the leaves of a last one. Levels
are built in Spark, several of them with each shuffle, and stored as node
rows that name their parent and hold the siblings met on the way to it.

To check a row, a recursive query climbs from its leaf to the root. It
appends the siblings and folds them with the digest of the row as it is now,
so the result equals the root only if the row has not changed. All leaves of
a tree meet at its top, so a node is stored once for every 2**levels leaves
below it, and no join key has more rows than that.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.rank import ordinal_rank
from ledgerspark.session import use_shared_checkpoint_dir

LEVELS = 10  # from a stored node to its parent, unless told otherwise

# The fold of a digest with the siblings on its path; the lowest bit of the
# place says on which side the sibling stands. A node without one is hashed alone.
_FOLDED = """aggregate({path}, named_struct('digest', {digest}, 'place', {place}), (done, sibling) -> named_struct(
    'digest', unhex(sha2(concat(if(done.place % 2 = 1, lower(hex(sibling)), ''), lower(hex(done.digest)),
                                if(done.place % 2 = 0, coalesce(lower(hex(sibling)), ''), '')), 256)),
    'place', shiftright(done.place, 1)), done -> done.digest)"""

CLIMB_SQL = f"""
WITH RECURSIVE climb AS (
  SELECT key, at, digest, parent, copies, CAST(NULL AS BINARY) AS subroot, path AS siblings,
         {_FOLDED.format(path='path', digest='current', place='at')} AS folded
  FROM {{leaves}}
  UNION ALL
  SELECT c.key, c.at, c.digest, n.parent, n.copies, coalesce(c.subroot, n.subroot), concat(c.siblings, n.path),
         {_FOLDED.format(path='n.path', digest='c.folded', place='n.at')}
  FROM climb c JOIN {{nodes}} n ON n.node = c.parent AND n.copy = c.at % c.copies
)
SELECT key, digest, subroot, siblings, folded FROM climb WHERE parent = {{top}} LIMIT ALL"""


class Manifest(NamedTuple):
    """``leaves`` and ``nodes`` (inner nodes) as stored rows with parents, the
    name of the ``top`` node and its digest, the ``root``; both None if there
    are no rows."""

    leaves: DataFrame
    nodes: DataFrame
    top: str | None
    root: bytes | None


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value with its length in bytes, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def subtree(digests: list[bytes], whole: bool, height: int) -> list[list[bytes]]:
    """``digests`` and the levels above them: ``height`` more if
    ``whole``, otherwise up to the first with a single node."""
    levels = [digests]
    while len(levels) <= height if whole else len(levels[-1]) > 1:
        texts = [d.hex().encode() for d in levels[-1]]
        levels.append([hashlib.sha256(b"".join(texts[i:i + 2])).digest() for i in range(0, len(texts), 2)])
    return levels


def _grouped(level: DataFrame, stage: int, levels: int) -> DataFrame:
    """Neighbouring nodes (tree, at, node, digest, leaves, ...) in groups of
    2**levels, with the levels above them and the node they share there."""
    size = 1 << levels
    # The first member of a second group goes to the first group as well, to
    # tell it that the tree goes on above it.
    group = F.when(F.col("at") == size, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.shiftright("at", levels))).cast("array<long>")
    members = F.array_sort(F.collect_list(F.struct("at", *[c for c in level.columns if c not in ("tree", "at")])))
    groups = level.withColumn("group", F.explode(group)).groupBy("tree", "group").agg(members.alias("members"))
    whole = (F.col("group") > 0) | (F.size("members") > size)
    groups = groups.select("tree", "group", F.slice("members", 1, size).alias("members"), whole.alias("whole"))

    @F.arrow_udf("array<array<binary>>")
    def subtrees(digests: pa.Array, whole: pa.Array) -> pa.Array:
        return pa.array([subtree(d, w, levels) for d, w in zip(digests.to_pylist(), whole.to_pylist())],
                        pa.list_(pa.list_(pa.binary())))

    leaves = F.aggregate("members", F.lit(0).cast("long"), lambda n, m: n + m.leaves)
    return groups.select(
        "tree", "group", "members", subtrees("members.digest", "whole").alias("levels"), leaves.alias("leaves"),
        F.ceil(leaves / size).cast("long").alias("copies"), F.concat_ws("/", F.lit(stage), "group", "tree").alias("parent")).checkpoint()


def _linked(groups: DataFrame) -> DataFrame:
    """The members of the groups as rows with their path and parent."""
    below = F.slice("levels", F.lit(1), F.size("levels") - 1)

    def path(i: Column) -> Column:
        return F.transform(below, lambda level, n: F.get(level, F.call_function("shiftright", i, n).bitwiseXOR(F.lit(1))))

    rows = F.transform("members", lambda m, i: F.struct(m.alias("member"), path(i).alias("path")))
    return (groups.select("parent", "copies", F.explode(rows).alias("row"))
            .select("row.member.*", "row.path", "parent", "copies"))


def _built(level: DataFrame, stage: int, levels: int) -> tuple[list[DataFrame], DataFrame, int]:
    """All levels above ``level``: the linked rows of each stored one, the
    tops of the trees, and the last stage."""
    stored = []
    while True:
        stage += 1
        groups = _grouped(level, stage, levels)
        stored.append(_linked(groups))
        level = groups.select("tree", F.col("group").alias("at"), F.col("parent").alias("node"),
                              F.get(F.element_at("levels", -1), F.lit(0)).alias("digest"), "leaves")
        if not groups.agg(F.max("group")).first()[0]:
            return stored, level, stage


def build(rows: DataFrame, levels: int = LEVELS) -> Manifest:
    """The manifest of ``rows`` (tree, key, digest, current).

    ``tree`` is the text that rows are partitioned by; null is a partition of
    its own and comes first. Leaves are ordered by ``key``, rows with equal
    keys by digest. ``current`` is the digest to check against the manifest,
    and is only kept beside the leaf. Each shuffle builds ``levels`` levels of
    a tree.
    """
    use_shared_checkpoint_dir(rows.sparkSession)
    ranked = ordinal_rank(rows.select("tree", "key", "digest", "current"), ["key", "digest", "current"], "n", ["tree"])
    leaves = ranked.select("tree", (F.col("n") - 1).alias("at"), "key", "digest", "current", F.lit(1).cast("long").alias("leaves"))
    (first, *upper), tops, stage = _built(leaves, 0, levels)
    ordered = ordinal_rank(tops, ["tree"], "n").select(
        F.lit(None).cast("string").alias("tree"), (F.col("n") - 1).alias("at"), "node", "digest", "leaves", F.col("digest").alias("subroot"))
    last, root, _ = _built(ordered, stage, levels)
    columns = ["node", "at", "path", "parent", "copies", "leaves"]
    inner = [u.select(*columns, F.lit(None).cast("binary").alias("subroot")) for u in (*upper, *last[1:])]
    nodes = reduce(DataFrame.unionByName, [last[0].select(*columns, "subroot"), *inner])
    nodes = nodes.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("leaves") / (1 << levels)).cast("long") - 1))).drop("leaves")
    top = root.select("node", "digest").first()
    return Manifest(first, nodes, top and top.node, top and bytes(top.digest))


def climbed(manifest: Manifest) -> DataFrame:
    """For every leaf its ``key`` and ``digest``, the ``subroot`` of its tree,
    the ``siblings`` from the leaf up to the root (null where a node has none)
    and ``folded``: the root that its current digest leads to."""
    spark = manifest.leaves.sparkSession
    return spark.sql(CLIMB_SQL, leaves=manifest.leaves, nodes=manifest.nodes, top=manifest.top or "")
