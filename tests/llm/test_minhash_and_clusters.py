import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.llm.conftest import prose

from ledgerspark.llm import clusters, minhash


def simple_set(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def simple_groups(rows):
    """(doc_id, set size, smallest id reachable) by comparing all pairs."""
    sets = [simple_set(t) for _, t in rows]
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                x, y = sorted((top(i), top(j)))
                root[y] = x
    ids = {}
    for i, (doc_id, _) in enumerate(rows):
        ids.setdefault(top(i), []).append(doc_id)
    return Counter((doc_id, len(sets[i]), min((x for x in ids[top(i)] if x is not None), default=None))
                   for i, (doc_id, _) in enumerate(rows))


def edited(text, pick, edits):
    words = text.split()
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"w{pick.randrange(10**6)}"
    return " ".join(words)


def near_copies_of(docs):
    return Counter(map(tuple, minhash.near_copies(docs).collect()))


def test_groups_equal_comparing_all_pairs(odd_docs, odd_rows):
    assert near_copies_of(odd_docs) == simple_groups(odd_rows)


@pytest.mark.parametrize("block", [256, 7])
def test_families_of_edited_copies(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK", block)
    pick = random.Random(4)
    rows = []
    for family in range(6):
        text = prose(family, 150)
        for _ in range(40):
            rows.append((len(rows), edited(text, pick, pick.randrange(8))))
            if pick.random() < 0.1:
                text = rows[-1][1]  # the next copies start from an edited one, so chains come up
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = simple_groups(rows)
    assert near_copies_of(docs) == expected
    assert 6 < len({c for _, _, c in expected}) < len(rows)


def test_blocks_find_what_connects_their_sets():
    pick = np.random.default_rng(8)
    base = np.unique(pick.integers(0, 2**60, 6000))
    sets = [np.unique(np.append(pick.choice(base, 5800, replace=False), pick.integers(0, 2**60, n))) for n in (0, 100, 300, 900, 5000)]
    similar = minhash.similar_pairs(sets, 85)
    exact = np.array([[100 * len(np.intersect1d(a, b)) >= 85 * len(np.union1d(a, b)) for b in sets] for a in sets])
    others = ~np.eye(5, dtype=bool)
    assert (similar[others] == exact[others]).all() and 0 < exact[others].sum() < 20
    assert list(minhash.connecting(np.array([1, 1, 1]), np.ones((3, 3), bool))) == []
    assert len(list(minhash.connecting(np.arange(5), np.ones((5, 5), bool)))) == 4


def test_every_coordinate_is_filled_and_agreement_follows_similarity():
    shingles = np.random.default_rng(2).integers(0, 2**63, 1200).astype(np.uint64)
    for count in (1, 2, 30, 1000):
        assert (minhash.sketch_of(shingles[:count]) != np.uint64(2**64 - 1)).all()
    a, b = minhash.sketch_of(shingles[:1000]), minhash.sketch_of(shingles[100:1100])
    assert abs((a == b).mean() - 900 / 1100) < 0.08


def simple_clusters(rows, rounds=10):
    """(vec_id, cluster, distance) with plain Python integers."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:8]]

    def assign():
        for i, v in kept:
            distances = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            yield i, v, distances.index(min(distances)), min(distances)

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v, k, _ in assign():
            members[k].append(v)
        centroids = [[sum(column) // len(m) for column in zip(*m)] if m else c for m, c in zip(members, centroids)]
    return Counter((i, k, d) for i, _, k, d in assign()), centroids


def vectors_like(seed, count):
    pick = random.Random(seed)
    middles = [[pick.gauss(0, 1) for _ in range(64)] for _ in range(5)]
    return [[float(np.float32(m + pick.gauss(0, 0.4))) for m in pick.choice(middles)] for _ in range(count)]


def test_clusters_equal_plain_integer_arithmetic(spark):
    rows = list(enumerate(vectors_like(1, 200)))
    rows += [(300, rows[3][1]), (301, None), (302, [1.0] * 63), (303, [float("nan")] * 64), (304, [float("-inf")] + [0.0] * 63),
             (305, [None] + [0.0] * 63), (306, []), (307, [0.0] * 64)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(5)
    vectors = clusters.integer_vectors(df, "embedding")
    centroids = clusters.centroids_of(vectors, clusters.starting_vectors(vectors, "vec_id"))
    placed = vectors.select("vec_id", clusters.assigned(F.col("components"), centroids).alias("p")).select("vec_id", "p.*")
    expected, middles = simple_clusters(rows)
    assert Counter(map(tuple, placed.collect())) == expected
    assert centroids.tolist() == middles


def test_progressive_search_keeps_ties_and_the_smaller_number():
    pick = np.random.default_rng(5)
    centroids = pick.integers(-3, 4, (9, 64))
    centroids[7] = centroids[2]
    vectors = np.concatenate([pick.integers(-3, 4, (500, 64)), centroids, np.zeros((1, 64), np.int64)])
    exact = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    found, distance = clusters.nearest(vectors, centroids)
    assert (found == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()


def test_coefficients_ascend_in_sign_changes():
    patterns = clusters.transformed(np.eye(64, dtype=np.int64)).T
    assert ((np.diff(patterns, axis=1) != 0).sum(axis=1) == np.arange(64)).all()


def test_nothing_in_nothing_out(spark, no_docs):
    assert minhash.near_copies(no_docs).count() == 0
    vectors = clusters.integer_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), "embedding")
    assert len(clusters.starting_vectors(vectors, "vec_id")) == 0
