"""Checked projections: drop, select and rename that fail on absent columns.

Spark silently ignores an absent name in ``drop`` and chains renames one by
one; the report needs both to be strict, and renames to be simultaneous.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quoted(name: str):
    """Column reference that treats ``name`` as a plain name (dots, digits,
    spaces and all)."""
    return F.col(f"`{name.replace('`', '``')}`")


def require_columns(df: DataFrame, names: Iterable[str], what: str = "column") -> None:
    """Raise a ``ValueError`` naming every absent column."""
    present = set(df.columns)
    missing = [n for n in dict.fromkeys(names) if n not in present]
    if missing:
        raise ValueError(f"missing {what}(s): {', '.join(repr(m) for m in missing)}")


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns by exact name; a repeated name is fine, an absent one an error."""
    names = list(dict.fromkeys(names))
    require_columns(df, names)
    gone = set(names)
    return df.select(*[quoted(c) for c in df.columns if c not in gone])


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Pick and order columns by exact name."""
    names = list(names)
    require_columns(df, names)
    return df.select(*[quoted(n) for n in names])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename several columns at once in one projection.

    All renames apply simultaneously (``a -> b`` together with ``b -> c``
    gives two distinct columns), identity pairs are allowed, and an absent
    source column is an error.
    """
    require_columns(df, mapping.keys())
    out = [mapping.get(c, c) for c in df.columns]
    dupes = sorted({c for c in out if out.count(c) > 1})
    if dupes:
        raise ValueError(f"rename would give duplicate columns: {dupes}")
    return df.select(*[quoted(c).alias(mapping.get(c, c)) for c in df.columns])
