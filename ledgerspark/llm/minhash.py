"""Near-duplicate texts by MinHash, with sketches filled by rounds of hashing.

A text is the set of its word shingles. Its sketch has a fixed number of
coordinates: in each round every shingle is hashed to one of them and a
coordinate keeps the first value it gets, the smallest of its round. As many
rounds again go through the coordinates one by one with all shingles, so none
stays empty. Two sketches agree in a coordinate with a probability equal to the
similarity of the sets, and closely so, as the coordinates are filled without
repetition. Texts that agree in a whole band of coordinates are candidates.

Every link is confirmed on the full sets, and the search looks for the links
that connect near copies rather than for all pairs:

1. Equal texts count once.
2. A text that shares too few of its shingles with all other candidates
   together cannot be linked to any and drops out.
3. In each group of candidates, all are compared with the one that has the
   fewest shingles of its own: it lies in the middle of the near copies.
4. Groups that are not connected by then are compared in full, in blocks of
   bounded size inside the tasks. Only links that connect something new leave
   a task, so no list of pairs comes up however large a group is.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.components import components
from ledgerspark.session import use_shared_checkpoint_dir

BLOCK = 256  # texts of a group that a task takes from each of two sides
_COLUMNS = 4096  # shingles compared at once
BANDS, BAND_SIZE = 48, 8  # at a similarity of 0.85, one link in four million shares no band
_ROUND_BITS = np.uint64(54)  # the bits above hold the round in which a coordinate was filled
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingles_of(text: str | None, shingle_words: int = 5) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes; A-Z count as a-z."""
    import xxhash

    words = (text or "").encode().lower().split()  # on bytes: A-Z and ASCII white space only
    starts = range(max(1, len(words) - shingle_words + 1) if words else 0)
    return np.unique(np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words])) for i in starts], np.uint64))


def _hashed(shingles: np.ndarray, rounds: np.ndarray) -> np.ndarray:
    """An independent hash of every shingle for every round (rows)."""
    x = (shingles ^ (rounds[:, None] * np.uint64(0xD6E8FEB86659FD93))) * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def sketch_of(shingles: np.ndarray, size: int = BANDS * BAND_SIZE) -> np.ndarray:
    """The ``size`` coordinates of a set that is not empty."""
    sketch = np.full(size, _EMPTY)
    # So many rounds fill all coordinates as a rule. Later rounds never lower a
    # filled one, so it does not matter how many are done at once.
    at_once = int(size * (np.log(size) + 1) / len(shingles)) + 1
    for first in range(0, size, at_once):
        rounds = np.arange(first, min(first + at_once, size), dtype=np.uint64)
        hashes = _hashed(shingles, rounds)
        values = (hashes >> np.uint64(10)) | (rounds << _ROUND_BITS)[:, None]
        np.minimum.at(sketch, (hashes % np.uint64(size)).astype(np.int64).ravel(), values.ravel())
        if (sketch != _EMPTY).all():
            return sketch
    for at in np.flatnonzero(sketch == _EMPTY):
        own_round = np.array([size + at], np.uint64)
        sketch[at] = (_hashed(shingles, own_round).min() >> np.uint64(10)) | (own_round[0] << _ROUND_BITS)
    return sketch


def bands_of(sketch: np.ndarray, size: int = BAND_SIZE) -> list[int]:
    """One 64-bit code for each band of coordinates."""
    import xxhash

    return [xxhash.xxh64_intdigest(band.tobytes(), i) for i, band in enumerate(sketch.reshape(-1, size))]


def _signatures(text: Column, shingle_words: int) -> Column:
    """(number of shingles, band codes) of a text column."""

    @F.arrow_udf("struct<size:long,bands:array<long>>")
    def signed(texts: pa.Array) -> pa.Array:
        sets = [shingles_of(t.as_py(), shingle_words) for t in texts]
        bands = [np.array(bands_of(sketch_of(s)), np.uint64).view(np.int64) if len(s) else np.empty(0, np.int64) for s in sets]
        return pa.StructArray.from_arrays([pa.array([len(s) for s in sets], pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                                          ["size", "bands"])

    return signed(text)


def _digest() -> Column:
    return F.md5(F.coalesce("text", F.lit("")))


def similar_pairs(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of ``sets`` (sorted, distinct) reach the similarity with which other."""
    sizes = np.array([len(s) for s in sets])
    values, codes, texts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    common = texts[codes] > 1
    codes, owner = (np.cumsum(texts > 1) - 1)[codes[common]], owner[common]
    order = np.argsort(codes, kind="stable")
    codes, owner = codes[order], owner[order]
    shared = np.zeros((len(sets), len(sets)))
    for first in range(0, int(codes[-1]) + 1 if len(codes) else 0, _COLUMNS):
        part = slice(*np.searchsorted(codes, [first, first + _COLUMNS]))
        holds = np.zeros((len(sets), _COLUMNS), np.float32)
        holds[owner[part], codes[part] - first] = 1
        shared += holds @ holds.T
    return 100 * shared >= percent * (sizes[:, None] + sizes - shared)


def connecting(roots: np.ndarray, similar: np.ndarray) -> Iterable[tuple[int, int]]:
    """Positions (a, b) of similar sets that connect what ``roots`` keeps apart."""
    groups = np.unique(roots, return_inverse=True)[1]
    for a in range(len(groups)):
        for b in np.flatnonzero(similar[a] & (groups != groups[a])):
            if groups[a] != groups[b]:
                groups[groups == groups[b]] = groups[a]
                yield a, int(b)


def _shingle_sets(docs: DataFrame, texts: DataFrame, shingle_words: int) -> DataFrame:
    """(text_id, shingles) of ``texts`` (text_id, digest), read from ``docs``."""

    @F.arrow_udf("array<long>")
    def shingles(texts: pa.Array) -> pa.Array:
        return pa.array([shingles_of(t.as_py(), shingle_words).view(np.int64) for t in texts], pa.list_(pa.int64()))

    found = docs.select(_digest().alias("digest"), "text").join(texts, "digest").dropDuplicates(["text_id"])
    return found.select("text_id", shingles("text").alias("shingles"))


def _links_to_middle(dealt: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the texts of each band and the one with the fewest
    shingles of its own."""

    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        def enough(x: np.ndarray, y: np.ndarray) -> bool:
            shared = len(x) + len(y) - len(np.union1d(x, y))
            return 100 * shared >= percent * (len(x) + len(y) - shared)

        return pa.array([enough(x.values.to_numpy(), y.values.to_numpy()) for x, y in zip(a, b)], pa.bool_())

    middle = dealt.groupBy("band").agg(F.min(F.struct("own", "text_id", "size")).alias("middle"))
    shared = F.least(F.col("size") - F.col("own"), F.col("middle.size") - F.col("middle.own"))
    pairs = (dealt.join(middle, "band").where(F.col("text_id") != F.col("middle.text_id"))
             .where(100 * shared >= percent * (F.col("size") + F.col("middle.size") - shared))
             .select(F.col("text_id").alias("a"), F.col("middle.text_id").alias("b")).distinct())
    sides = [sets.select(F.col("text_id").alias(side), F.col("shingles").alias(f"of_{side}")) for side in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").where(similar("of_a", "of_b")).select("a", "b")


def _links_across(dealt: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between texts of a band with different ``root``.

    The texts of a band are dealt to blocks, and each two blocks meet in one row.
    """

    @F.arrow_udf("array<struct<a:long,b:long>>")
    def link(groups: pa.Array) -> pa.Array:
        rows = []
        for group in groups:
            ids, roots = (group.values.field(name).to_numpy() for name in ("text_id", "root"))
            members = [s.values.to_numpy() for s in group.values.field("shingles")]
            rows.append([{"a": int(ids[a]), "b": int(ids[b])} for a, b in connecting(roots, similar_pairs(members, percent))])
        return pa.array(rows, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    # A text needs enough shingles in common with the one that has the fewest of its own.
    least_own = dealt.groupBy("band").agg(F.min("own").alias("least_own"))
    likely = dealt.join(least_own, "band").where(100 * (F.col("size") - F.col("own")) >= percent * (F.col("size") + F.col("least_own")))
    apart = (likely.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count(F.lit(1)).alias("texts"))
             .where("low < high").select("band", F.ceil(F.col("texts") / BLOCK).cast("int").alias("blocks")))
    own_block = F.pmod(F.xxhash64("text_id"), F.col("blocks")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least(own_block, other), F.greatest(own_block, other)))
    groups = (likely.join(apart, "band").join(sets, "text_id").select("band", F.explode(meets).alias("blocks"), "text_id", "root", "shingles")
              .groupBy("band", "blocks").agg(F.collect_list(F.struct("text_id", "root", "shingles")).alias("members")))
    return groups.select(F.explode(link("members")).alias("link")).select("link.*")


def near_copy_links(docs: DataFrame, texts: DataFrame, percent: int = 85, shingle_words: int = 5) -> DataFrame:
    """Links (a, b) that connect all ``texts`` (text_id, digest, bands) whose
    sets have a similarity of ``percent`` or more."""
    each = texts.select("text_id", F.explode("bands").alias("band"))
    common = each.groupBy("band").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select("band")
    candidates = each.join(common, "band", "left_semi").checkpoint()
    named = texts.select("text_id", "digest").join(candidates, "text_id", "left_semi")
    sets = _shingle_sets(docs, named, shingle_words).checkpoint()
    own = (sets.select("text_id", F.explode("shingles").alias("shingle")).groupBy("shingle")
           .agg(F.count(F.lit(1)).alias("texts"), F.min("text_id").alias("text_id")).where("texts = 1")
           .groupBy("text_id").agg(F.count(F.lit(1)).alias("own")))
    counted = (sets.select("text_id", F.size("shingles").cast("long").alias("size")).join(own, "text_id", "left")
               .select("text_id", "size", F.coalesce("own", F.lit(0)).alias("own")))
    dealt = candidates.join(counted.where(100 * (F.col("size") - F.col("own")) >= percent * F.col("size")), "text_id").checkpoint()
    links = _links_to_middle(dealt, sets, percent).checkpoint()
    roots = components(links, "a", "b")
    rooted = dealt.join(roots, dealt["text_id"] == roots["node"], "left").select(*dealt.columns, F.coalesce("root", "text_id").alias("root"))
    return links.unionByName(_links_across(rooted, sets, percent))


def near_copies(docs: DataFrame, percent: int = 85, shingle_words: int = 5) -> DataFrame:
    """Group the texts of ``docs`` (doc_id, text) by chains of near copies.

    One row per document: ``doc_id``, ``n_shingles`` (distinct shingles of
    ``shingle_words`` words; a shorter text is one) and ``component_id``, the
    smallest doc_id that links lead to, its own included. Null and wordless
    texts are linked with nothing. Rows without an id belong to groups like
    any other; a group of such rows only has a null ``component_id``. An empty
    table gives an empty result.
    """
    use_shared_checkpoint_dir(docs.sparkSession)
    signed = docs.select("doc_id", _digest().alias("digest"), _signatures(F.col("text"), shingle_words).alias("s"))
    # The checkpoint fixes the numbers of the texts.
    texts = (signed.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.first("s").alias("s"))
             .select(F.monotonically_increasing_id().alias("text_id"), "digest", "first_id", "s.*").checkpoint())
    roots = components(near_copy_links(docs, texts, percent, shingle_words), "a", "b")
    rooted = (texts.join(roots, texts["text_id"] == roots["node"], "left")
              .select("digest", "size", "first_id", F.coalesce("root", "text_id").alias("root")))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(first, "root").select("digest", "size", "component_id")
    component = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return docs.select("doc_id", _digest().alias("digest")).join(groups, "digest").select(
        "doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"))
