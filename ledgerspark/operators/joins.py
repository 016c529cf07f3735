"""Lookup joins of facts against dimension tables.

Lookups (calendar, centres, concepts, chart of accounts) are small next to
the facts, so the fact side should not shuffle for them. Which lookups are
small is left to Spark: it knows the size of their files when it plans a join
and broadcasts those below ``spark.sql.autoBroadcastJoinThreshold``, without
running a job. A lookup that has outgrown it is shuffled, and adaptive
execution splits keys with many facts.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerspark.operators.columns import quoted, require_columns

def _kind(dt: T.DataType) -> str:
    if isinstance(dt, (T.StringType, T.VarcharType, T.CharType)):
        return "text"
    if isinstance(dt, T.NumericType):
        return "number"
    return dt.typeName()


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    on: Sequence[tuple[str, str]] | str,
    add: Iterable[str | tuple[str, str]],
    how: str = "left",
) -> DataFrame:
    """Attach ``add`` columns of ``dim`` to ``fact`` by exact key equality.

    ``on`` is a key name shared by both sides, or ``(fact_key, dim_key)``
    pairs; only the fact's key columns remain. ``add`` items are a dim column
    name or ``(dim_column, output_name)``. Keys must have the same kind on
    both sides: joining text codes with numbers is an error, because Spark
    would coerce ``'0123' = 123`` to true. A key listed twice in ``dim``
    repeats the fact row, as a relational join does.
    """
    pairs = [(on, on)] if isinstance(on, str) else list(on)
    adds = [(a, a) if isinstance(a, str) else a for a in add]
    require_columns(fact, [f for f, _ in pairs], "fact key column")
    require_columns(dim, [d for _, d in pairs] + [a for a, _ in adds], "lookup column")
    fdt = {f.name: f.dataType for f in fact.schema.fields}
    ddt = {f.name: f.dataType for f in dim.schema.fields}
    for f, d in pairs:
        if _kind(fdt[f]) != _kind(ddt[d]):
            raise TypeError(f"join key {f!r} ({fdt[f].simpleString()}) does not match "
                            f"{d!r} ({ddt[d].simpleString()})")
    clash = {o for _, o in adds} & set(fact.columns)
    if clash:
        raise ValueError(f"lookup columns already in the fact: {sorted(clash)}")
    keys = [f"__k{i}" for i in range(len(pairs))]
    right = dim.select(*[quoted(d).alias(k) for (_, d), k in zip(pairs, keys)],
                       *[quoted(a).alias(o) for a, o in adds])
    cond = [fact[f"`{f}`"] == right[k] for (f, _), k in zip(pairs, keys)]
    joined = fact.join(right, cond, how)
    return joined.select(*[fact[f"`{c}`"] for c in fact.columns], *[right[o] for _, o in adds])
