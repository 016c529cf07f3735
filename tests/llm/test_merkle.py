import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from ledgerspark.llm import merkle


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(levels: list[list[str]], place: int) -> list[str]:
    """The siblings of a leaf, level by level ('' where it has none)."""
    found = []
    for level in levels[:-1]:
        other = place ^ 1
        found.append(level[other] if other < len(level) else "")
        place //= 2
    return found


def levels_of(digests: list[str]) -> list[list[str]]:
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def folded(start: str, siblings: list[str], place: int) -> str:
    for s in siblings:
        start = digest(s, start) if place % 2 else digest(start, s)
        place //= 2
    return start


def expected(rows):
    """(key, digest, subroot, siblings, folded) by building the whole tree in memory."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2], r[3]))
    trees = [(tree, list(group)) for tree, group in groupby(rows, key=lambda r: r[0])]
    built = [levels_of([r[2] for r in group]) for _, group in trees]
    top = levels_of([levels[-1][0] for levels in built])
    for n, ((_, group), levels) in enumerate(zip(trees, built)):
        for at, (_, key, leaf, current) in enumerate(group):
            below, above = climb(levels, at), climb(top, n)
            root = folded(folded(current, below, at), above, n)
            yield key, leaf, levels[-1][0], "".join(below + above), root


@pytest.mark.parametrize("levels", [2, 10])
def test_proofs_equal_a_tree_built_in_memory(spark, levels):
    sizes = {"en": 45, "fr": 16, "de": 17, "": 1, None: 5, "es": 2, "it": 4, "pt": 3}
    rows = [(tree, key if key % 9 else None, digest(str(tree), str(key // 2)), digest("now" if key % 7 == 0 else "", str(key)))
            for tree, size in sizes.items() for key in range(size)]
    df = spark.createDataFrame(rows, "tree string, key long, digest string, current string")
    manifest = merkle.build(df.select("tree", "key", F.unhex("digest").alias("digest"), F.unhex("current").alias("current")), levels)
    text = [F.lower(F.hex(c)).alias(c) for c in ("digest", "subroot")]
    siblings = F.lower(F.array_join(F.transform("siblings", F.hex), "")).alias("siblings")
    got = merkle.climbed(manifest).select("key", *text, siblings, F.lower(F.hex("folded")).alias("folded")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected(rows), key=str)


def test_only_changed_rows_miss_the_root(spark):
    rows = spark.range(3000).select(F.lit("t").alias("tree"), F.col("id").alias("key"), merkle.row_digest([F.col("id")]).alias("digest"))
    changed = F.col("key") % 7 == 0
    manifest = merkle.build(rows.withColumn("current", F.when(changed, merkle.row_digest([F.col("key") + 1])).otherwise(F.col("digest"))))
    wrong = merkle.climbed(manifest).where(F.col("folded") != F.lit(manifest.root))
    assert {r.key for r in wrong.collect()} == set(range(0, 3000, 7))


def test_row_digest_tells_null_from_text_and_counts_bytes(spark):
    row = spark.createDataFrame([(None, "é-", 12)], "a string, b string, c long")
    got = row.select(merkle.row_digest([F.col(c) for c in "abc"]).alias("d")).first().d
    assert bytes(got).hex() == digest("-", "3:é-", "2:12")


def test_no_rows_no_root(spark):
    manifest = merkle.build(spark.createDataFrame([], "tree string, key long, digest binary, current binary"))
    assert manifest.root is None and merkle.climbed(manifest).count() == 0
