"""Medians of groups that lie in many tasks, against sorting them in plain Python."""

import random
from collections import Counter

import pytest

from ledgerspark.operators.medians import lower_medians

TYPES = "kind string, site long, value long, copies long"


@pytest.mark.parametrize("slices", [None, 7, 40])
def test_medians_of_large_small_and_null_groups(spark, slices):
    pick = random.Random(5)
    groups = {("big", 1): [pick.randrange(-10**6, 10**6) for _ in range(20_000)],
              ("even", 1): [4, 1, 3, 2], ("one", 2): [7], (None, 2): [5, 5, 9], ("big", None): [-1] * 900 + [3] * 901,
              ("wide", 1): [-2**62, 0, 2**62, 1, 1]}
    rows = [(*g, v, n) for g, values in groups.items() for v, n in Counter(values).items()]
    rows += [("big", None, 3, 2), ("one", 2, None, 50), ("none", 1, None, 1)]  # a value in two rows; no values
    groups["big", None] += [3, 3]
    pick.shuffle(rows)
    got = lower_medians(spark.createDataFrame(rows, TYPES), ["kind", "site"], "value", "copies",
                        num_slices=slices).collect()
    assert {(r.kind, r.site): (r.median, r.n) for r in got} == {
        g: (sorted(v)[(len(v) + 1) // 2 - 1], len(v)) for g, v in groups.items()}
    assert len(got) == len(groups)


def test_no_rows_no_medians(spark):
    assert lower_medians(spark.createDataFrame([], TYPES), ["kind"], "value", "copies").count() == 0
