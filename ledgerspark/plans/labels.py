"""Suggestions for labels that a lookup does not know.

Sheets are typed by hand, so a cost centre or an account may differ from its
lookup entry in case, accents or spaces only. Such a label matches nothing,
and its money is reported without a unit or not at all.
"""

from __future__ import annotations

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.money import sum_or_zero

# Characters with the Unicode property White_Space.
_WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def plain_label(label: str) -> str:
    """``label`` without case, accents, outer and repeated white space."""
    letters = "".join(c for c in unicodedata.normalize("NFD", label) if unicodedata.category(c) != "Mn")
    return _WHITE_SPACE.sub(" ", letters.casefold()).strip(" ")


def _plain(label: Column) -> Column:
    """``plain_label`` of a column; nulls stay null. Spark has no built-in for
    the decomposition of accented letters."""

    @F.arrow_udf("string")
    def plain(labels: pa.Array) -> pa.Array:
        return pa.array([None if v is None else plain_label(v) for v in labels.to_pylist()], pa.string())

    return plain(label)


def label_suggestions(lines: DataFrame, label: str, lookup: DataFrame, key: str, number_text: bool = False) -> DataFrame:
    """For each ``label`` of ``lines`` that is not a ``key`` of ``lookup``, the
    keys that differ from it in case, accents or white space only.

    One row per label and suggestion, or one with a null suggestion, each with
    the label's number of lines and its summed ``amount``. With
    ``number_text`` a final ``.0``, as left by spreadsheets that read a code as
    a number, makes no difference either. Null labels are left out.

    Lines are summed per label first, so only distinct labels are compared.
    """
    known = lookup.select(F.col(key).alias("suggestion")).where(F.col("suggestion").isNotNull()).distinct()
    sums = (lines.where(F.col(label).isNotNull()).groupBy(F.col(label).alias("label"))
            .agg(F.count(F.lit(1)).alias("lines"), sum_or_zero("amount").alias("amount")))
    unknown = sums.join(known, sums["label"] == known["suggestion"], "left_anti")

    def likeness(column: str) -> Column:
        plain = _plain(F.col(column))
        return F.regexp_replace(plain, r"\.0\z", "") if number_text else plain

    return (unknown.withColumn("likeness", likeness("label"))
            .join(known.withColumn("likeness", likeness("suggestion")), "likeness", "left")
            .select("label", "suggestion", "lines", "amount"))
