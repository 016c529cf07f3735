"""Near-duplicate texts by SimHash, found through a Gray-order hierarchical index.

A text's fingerprint has 64 bits, each the majority of that bit over the
hashes of its word shingles; near copies differ in few bits. The search works
on distinct fingerprints and in two levels.

*Upper nodes* are masked bit patterns: with ``d`` differing bits allowed and
the 64 bits cut into ``d + 2`` blocks, two near fingerprints agree on two
blocks at least. Fingerprints are dealt to one group for each pair of blocks,
keyed by the bits they share there.

*Inside a group* fingerprints are sorted by Gray rank, so that neighbours in
the order differ in few bits. Runs of neighbours become nodes that hold the
bits their members share, level above level. A search walks down from the
root, adds up the differences of a query with each node's shared bits, and
leaves a whole node out once they exceed the limit.

A group that many near copies share may grow large. Its members are dealt
again by ten blocks instead, where a group has at most 2**14 possible members
by construction, so no task meets an unbounded group and no link is lost.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.components import components
from ledgerspark.session import use_shared_checkpoint_dir

BITS = 64
FINE_BLOCKS = 10
LARGE_GROUP = 4_000
_FAN_OUT = 8
_PAIRS_AT_ONCE = 1 << 22
_ONES = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint_of(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text as an unsigned number; 0 for a text without words."""
    import xxhash

    words = (text or "").encode().lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    set_bits = np.zeros(BITS, np.int64)
    for at in range(0, count, 1 << 15):
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), 42)
                  for i in range(at, min(count, at + (1 << 15)))]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > count, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The SimHash of a text column as a 64-bit number (bits as in ``fingerprint_of``).

    Shingles are ``shingle_words`` words joined by a space, repeats included;
    a shorter text is one shingle, a null or wordless text gives 0.
    """

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        values = [fingerprint_of(t.as_py(), shingle_words) for t in texts]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return hashed(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each 64-bit pattern in the reflected Gray order."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Levels of nodes over ``codes``, one tree for each value of ``groups``.

    ``codes`` must be sorted by group and Gray rank. Level 0 holds the codes
    themselves, the last level one root for each group.
    """

    def __init__(self, codes: np.ndarray, groups: np.ndarray):
        shared_ones, shared_zeros = codes, ~codes
        self.levels = []
        while True:
            starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
            sizes = np.diff(np.append(starts, len(groups)))
            self.levels.append([shared_ones, shared_ones | shared_zeros, None])
            if (sizes == 1).all():
                break
            place = np.arange(len(groups)) - np.repeat(starts, sizes)
            first = np.flatnonzero(place % _FAN_OUT == 0)
            shared_ones = np.bitwise_and.reduceat(shared_ones, first)
            shared_zeros = np.bitwise_and.reduceat(shared_zeros, first)
            self.levels[-1][2] = first
            groups = groups[first]
        self.roots = np.repeat(np.arange(len(groups)), self._leaves())

    def _leaves(self) -> np.ndarray:
        """How many codes lie under each root."""
        first = np.arange(len(self.levels[-1][0]))
        for _, _, children in reversed(self.levels[:-1]):
            first = children[first]
        return np.diff(np.append(first, len(self.levels[0][0])))

    def near(self, queries: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, code) of one group that differ in at most ``limit``
        bits; ``queries`` are positions in ``codes``."""
        codes = self.levels[0][0]
        nodes, differences, above = self.roots[queries], np.zeros(len(queries), np.int64), np.zeros(len(queries), np.uint64)
        for depth in range(len(self.levels) - 1, -1, -1):
            pattern, mask, _ = self.levels[depth]
            fresh = mask[nodes] & ~above  # bits that the parent did not settle yet
            differences = differences + np.bitwise_count((codes[queries] ^ pattern[nodes]) & fresh)
            alive = differences <= limit
            queries, nodes, differences = queries[alive], nodes[alive], differences[alive]
            if depth == 0:
                return queries, nodes
            children = self.levels[depth - 1][2]
            ends = np.append(children[1:], len(self.levels[depth - 1][0]))
            sizes = ends[nodes] - children[nodes]
            above = np.repeat(mask[nodes], sizes)
            within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            queries, differences = np.repeat(queries, sizes), np.repeat(differences, sizes)
            nodes = np.repeat(children[nodes], sizes) + within
        raise AssertionError("an index has at least one level")


def linked_within(codes: np.ndarray, groups: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (code, smaller code) that connect what lies within ``limit`` bits
    inside each group: a star for each connected set instead of all pairs."""
    order = np.lexsort((gray_rank(codes), groups))
    codes, groups = codes[order], groups[order]
    index = GrayIndex(codes, groups)
    # The work for a query is at most the size of its group.
    sizes = np.unique(groups, return_inverse=True, return_counts=True)
    block = np.cumsum(sizes[2][sizes[1]]) // _PAIRS_AT_ONCE
    found = [index.near(q, limit) for q in np.split(np.arange(len(codes)), np.flatnonzero(np.diff(block)) + 1)]
    a, b = (np.concatenate(side) for side in zip(*found))
    first = np.arange(len(codes))
    while True:  # hand the smallest position on along the links, halving the way each time
        lower = first.copy()
        np.minimum.at(lower, a, first[b])
        lower = np.minimum(lower, lower[lower])
        if (lower == first).all():
            break
        first = lower
    apart = np.flatnonzero(first != np.arange(len(codes)))
    return codes[apart], codes[first[apart]]


def _dealt(codes: DataFrame, blocks: int, shared: int) -> DataFrame:
    """A row (group mask, masked pattern, code) for each choice of ``shared`` blocks."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in chosen) for chosen in combinations(range(blocks), shared)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    return (codes.select("code", F.explode(F.lit(signed).cast("array<long>")).alias("mask"))
            .select("mask", F.col("code").bitwiseAND(F.col("mask")).alias("pattern"), "code"))


def _links(groups: DataFrame, max_bits: int) -> DataFrame:
    """Links inside groups given as rows with an array ``codes``."""

    @F.arrow_udf("array<struct<a:long,b:long>>")
    def search(lists: pa.Array) -> pa.Array:
        codes = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        sizes = np.diff(lists.offsets.to_numpy())
        rows = np.repeat(np.arange(len(lists)), sizes)
        pair = pa.struct([("a", pa.int64()), ("b", pa.int64())])
        if not len(codes):
            return pa.array([[]] * len(lists), pa.list_(pair))
        a, b = linked_within(codes, rows, max_bits)
        links = pa.StructArray.from_arrays([a.view(np.int64), b.view(np.int64)], fields=list(pair))
        # All links of a batch are returned with its first row: only their set matters.
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.full(len(lists), len(a))), pa.int32()), links)

    return groups.select(F.explode(search("codes")).alias("link")).select("link.a", "link.b")


def near_fingerprints(codes: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that connect all distinct ``code`` values within ``max_bits`` bits.

    Fingerprints within the limit of each other end up connected, if not
    always by a direct link. Nulls are ignored.
    """
    if not 0 <= max_bits <= FINE_BLOCKS - 2:
        raise ValueError(f"max_bits must be between 0 and {FINE_BLOCKS - 2}")
    key = ["mask", "pattern"]
    dealt = _dealt(codes, max_bits + 2, 2)
    sizes = dealt.groupBy(*key).agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    small = dealt.join(sizes.where(F.col("size") <= LARGE_GROUP), key, "left_semi")
    crowded = dealt.join(sizes.where(F.col("size") > LARGE_GROUP), key, "left_semi").select("code").distinct()
    fine = _dealt(crowded, FINE_BLOCKS, FINE_BLOCKS - max_bits)
    return _links(small.unionByName(fine).groupBy(*key).agg(F.collect_list("code").alias("codes"))
                  .where(F.size("codes") > 1), max_bits)


def near_copies(docs: DataFrame, max_bits: int = 2, shingle_words: int = 3) -> DataFrame:
    """Group the texts of ``docs`` (doc_id, text) by chains of near fingerprints.

    One row per document: ``doc_id``, ``fingerprint`` (64-bit number),
    ``component_id`` (the smallest doc_id that links lead to, its own
    included) and ``row_key`` / ``kept_key``: a digest of the row, and that of
    the one row that stands for the group. Rows without an id belong to
    groups like any other; a group of such rows only has a null
    ``component_id``. Wordless texts share the fingerprint 0. An empty table
    gives an empty result.
    """
    use_shared_checkpoint_dir(docs.sparkSession)
    prints = docs.select("doc_id", row_key().alias("row_key"),
                         fingerprint(F.col("text"), shingle_words).alias("fingerprint")).checkpoint()
    best = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("best")
    codes = prints.groupBy(F.col("fingerprint").alias("code")).agg(best)
    roots = components(near_fingerprints(codes.select("code"), max_bits), "a", "b")
    rooted = (codes.join(roots, codes["code"] == roots["node"], "left")
              .select("code", F.coalesce("root", "code").alias("root"), "best"))
    chosen = rooted.groupBy("root").agg(F.min("best").alias("chosen"))
    groups = rooted.join(chosen, "root").select("code", "chosen")
    return (prints.join(groups, prints["fingerprint"] == groups["code"])
            .select("doc_id", "fingerprint", F.col("chosen.doc_id").alias("component_id"),
                    "row_key", F.col("chosen.row_key").alias("kept_key")))


def row_key() -> Column:
    """A digest of (doc_id, text) that tells rows apart where ids repeat or lack."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in ("doc_id", "text")]
    return F.md5(F.concat(parts[0], F.lit("\n"), parts[1]))


def without_near_copies(docs: DataFrame, max_bits: int = 2, shingle_words: int = 3) -> DataFrame:
    """``docs`` with one row left of each group of near copies: the one with
    the smallest doc_id (rows without an id come last, ties go by content)."""
    key = "__row_key"
    kept = near_copies(docs, max_bits, shingle_words).select(F.col("kept_key").alias(key)).distinct()
    return docs.withColumn(key, row_key()).dropDuplicates([key]).join(kept, key, "left_semi").drop(key)
