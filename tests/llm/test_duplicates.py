import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from tests.llm.conftest import prose

from ledgerspark.llm import simhash, substrings
from ledgerspark.llm.components import components
from ledgerspark.llm.substrings import without_repeats


def simple_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def linked(codes, limit):
    """Root of each code by comparing all pairs."""
    root = {c: c for c in codes}

    def top(c):
        while root[c] != c:
            c = root[c]
        return c

    for a in codes:
        for b in codes:
            if a < b and (a ^ b).bit_count() <= limit:
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {c: top(c) for c in codes}


def test_groups_equal_comparing_all_pairs(odd_docs, odd_rows):
    got = Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in simhash.near_copies(odd_docs).collect())
    prints = [simple_fingerprint(t) for _, t in odd_rows]
    roots = linked(set(prints), 2)
    first = {}
    for (doc_id, _), p in zip(odd_rows, prints):
        known = first.setdefault(roots[p], doc_id)
        first[roots[p]] = doc_id if known is None else known if doc_id is None else min(known, doc_id)
    assert got == Counter((i, p, first[roots[p]]) for (i, _), p in zip(odd_rows, prints))


def test_one_row_stays_of_each_group(odd_docs, odd_rows):
    kept = simhash.without_near_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == len(set(linked({simple_fingerprint(t) for _, t in odd_rows}, 2).values()))


def test_crowded_groups_are_dealt_anew_without_losing_links(spark, monkeypatch):
    pick = np.random.default_rng(1)
    near = [0x5A5A5A5A12345678 ^ int(pick.integers(0, 1 << 12)) for _ in range(150)]
    far = [int(x) for x in pick.integers(0, 1 << 63, 300)]
    codes = sorted(set(near + far))
    for large in (4_000, 20):
        monkeypatch.setattr(simhash, "LARGE_GROUP", large)
        df = spark.createDataFrame([(c,) for c in codes], "code long")
        found = {r.node: r.root for r in components(simhash.near_fingerprints(df), "a", "b").collect()}
        assert {c: found.get(c, c) for c in codes} == linked(codes, 2)


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(200)] + [(500, 501), (501, 500), (7, 7), (None, 3)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert found == {**{i: 0 for i in range(1, 201)}, 501: 500}


def expected_without_repeats(rows, window):
    texts = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    seen = Counter(tuple(w[i:i + window]) for w in texts for i in range(len(w) - window + 1))
    for (doc_id, _), words in zip(rows, texts):
        gone = set()
        for i in range(len(words) - window + 1):
            if seen[tuple(words[i:i + window])] > 1:
                gone.update(range(i, i + window))
        yield doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("rows_of_a_task", [20_000, 3])
def test_repeats_are_removed_wherever_they_stand(spark, odd_docs, odd_rows, monkeypatch, rows_of_a_task):
    monkeypatch.setattr(substrings, "SLICE", rows_of_a_task)
    got = Counter(tuple(r) for r in without_repeats(odd_docs).collect())
    assert got == Counter(expected_without_repeats(odd_rows, 35))
    assert sum(n for _, _, n, _ in got) > 0


def test_windows_at_the_ends_of_shared_passages(spark):
    passage = prose(1, 50).split()
    rows = [(i, " ".join(prose(10 + i, 9).split() + passage[i:50 - i] + prose(30 + i, 9).split())) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for window in (10, 35):
        assert Counter(map(tuple, without_repeats(docs, window).collect())) == Counter(expected_without_repeats(rows, window))


def test_nothing_in_nothing_out(no_docs):
    assert simhash.near_copies(no_docs).count() == 0
    assert simhash.without_near_copies(no_docs).count() == 0
    assert without_repeats(no_docs).count() == 0


def test_only_runs_that_may_repeat_leave_their_task(spark):
    shared = prose(7, 60)
    docs = spark.createDataFrame([(i, f"{prose(50 + i, 300)} {shared}") for i in range(4)], "doc_id long, text string")
    rows = substrings._keyed(docs)
    runs = substrings._runs(rows, 35)
    repeated = runs.groupBy("anchor").count().where("count > 1").select("anchor")
    marked = substrings._runs(rows, 35, substrings._marks(repeated, "anchor"))
    assert Counter(marked.collect()) == Counter(runs.join(repeated, "anchor", "left_semi").select(*runs.columns).collect())
    assert 0 < marked.count() < runs.count() / 2


@pytest.mark.parametrize("width", [1, 2, 5, 28])
def test_smallest_hash_of_each_stretch(width):
    values = np.random.default_rng(width).integers(0, 1 << 63, 200).astype(np.uint64)
    values[50:90] = values[50]  # of equal ones the first counts
    wanted = [i + int(values[i:i + width].argmin()) for i in range(len(values) - width + 1)]
    assert substrings.first_smallest(values, width).tolist() == wanted
